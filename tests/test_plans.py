"""Test the physical plan properties that determine whether the queries scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from parcelscope.marts.sampling import filter_related_tables
from parcelscope.operators.joins import lookup, prefilter_by_keys
from parcelscope.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    assign_range_partitions,
)
from parcelscope.plans import (
    customers,
    delivery,
    intake,
    marts,
    models,
    reports,
    sellers,
)
from parcelscope.reports.customers import CUBE_DIMENSIONS, CUSTOMER_KEY, dashboard_cube
from parcelscope.session import session_settings
from parcelscope.sources import scratch
from parcelscope.sources.tables import Tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with session_settings(
        spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield explain


def test_monthly_report_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(reports.monthly_orders_revenue(spark, small_dir))
    assert "EqualNullSafe(order_status,delivered)" in plan
    assert "struct<order_id:string,review_score:int>" in plan
    assert (
        "struct<order_id:string,price:decimal(12,2),freight_value:decimal(12,2)>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning(order_id") == 3


def test_order_mart_avoids_python_udfs_and_unscalable_operators(
    spark, small_dir, plan_of
):
    plan = plan_of(marts.order_mart(spark, small_dir))
    assert not re.search(
        "Python|collect_|Window|SinglePartition|Cartesian|Broadcast", plan
    )


def test_report_on_view_prunes_unused_aggregations(spark, small_dir, plan_of):
    plan = plan_of(delivery.delivery_by_state(spark, small_dir))
    assert sorted(re.findall(r"(\w+)\.parquet", plan)) == [
        "market_customers",
        "market_orders",
        "order_items",
    ]


def test_model_frame_prunes_main_payment_type(spark, small_dir, plan_of):
    assert "payment_type" not in plan_of(models.model_frame(spark, small_dir))


def test_single_row_summaries_avoid_cross_joins(spark, small_dir, plan_of):
    for build_summary in (reports.executive_summary, reports.data_quality_summary):
        assert not re.search(
            "Cartesian|NestedLoop", plan_of(build_summary(spark, small_dir))
        )


def test_cube_shuffles_only_aggregates_after_explode(spark, small_dir, plan_of):
    plan_after_explode = plan_of(customers.dashboard_cube(spark, small_dir)).split(
        "Generate"
    )[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_after_explode) == [
        "rolled_up"
    ]


def test_cube_counts_distinct_customers_exactly_without_exploding_customer_rows(
    spark, plan_of
):
    cardinalities = {CUSTOMER_KEY: 150, **dict.fromkeys(CUBE_DIMENSIONS, 4)}
    mart_df = spark.range(1_000).selectExpr(
        *(
            f"string(nullif(pmod(hash(id, '{name}'), {count}), 0)) AS {name}"
            for name, count in cardinalities.items()
        ),
        *(
            f"true AS {name}"
            for name in ("delivered_flag", "late_flag", "low_review_flag")
        ),
        *(f"id AS {name}" for name in ("total_gmv", "review_score", "delivery_days")),
    )
    cube_df = dashboard_cube(mart_df)
    assert CUSTOMER_KEY not in plan_of(cube_df).split("Generate")[0]
    expected_df = mart_df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id(), F.count("*"), F.count_distinct(CUSTOMER_KEY)
    )
    actual_df = cube_df.select(*CUBE_DIMENSIONS, "rolled_up", "orders", "customers")
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(
        map(tuple, expected_df.collect()), key=str
    )


def test_top_sellers_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .*Partial",
        plan_of(sellers.category_pain_sellers(spark, small_dir)),
    )


def test_upload_headers_are_extracted_once_before_shuffle(spark, small_dir, plan_of):
    after_shuffle, before_shuffle = plan_of(
        intake.raw_drop_check(spark, small_dir)
    ).split("Exchange")
    assert (
        "content" not in after_shuffle
        and before_shuffle.count("regexp_extract(content") == 1
    )


def test_lookup_allows_aqe_skew_join_unlike_plain_join(spark, plan_of):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.nullif(key, F.lit("1")).alias("key"), F.rand(1).alias("x")
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("x").alias("total"))
    small_partition_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }

    def uses_skew_join(joined_df) -> bool:
        shares_df = (
            joined_df.groupBy("key")
            .agg(F.max(F.col("x") / F.col("total")).alias("share"))
            .where("share < 1")
        )
        assert len(shares_df.collect()) == 1
        return "skew=true" in plan_of(shares_df)

    with session_settings(spark, small_partition_settings):
        assert uses_skew_join(lookup(skewed_df, totals_df, ["key"], "inner"))
        assert not uses_skew_join(skewed_df.join(totals_df, "key"))


def test_rows_of_unselected_orders_are_filtered_before_shuffle(spark, capsys):
    keys = ("order_id", "customer_id", "product_id", "seller_id")
    df = spark.range(20_000).select(
        *(F.col("id").cast("string").alias(key) for key in keys)
    )
    with session_settings(spark, NO_BROADCASTS):
        payments_df = filter_related_tables(
            Tables(lambda _: df), df.where("int(order_id) < 300")
        ).payments
        assert sorted(int(row.order_id) for row in payments_df.collect()) == list(
            range(300)
        )
    payments_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 400


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (128, 2_500)])
def test_undersized_prefilter_has_no_false_negatives(spark, words, most):
    df = spark.range(20_000)
    retained_ids = [
        row.id
        for row in prefilter_by_keys(df, df.where("id < 1000"), "id", words).collect()
    ]
    assert (
        set(retained_ids) >= set(range(1_000))
        and len(set(retained_ids)) == len(retained_ids) <= most
    )


@pytest.mark.usefixtures("many_slices")
def test_single_group_is_balanced_across_range_partitions(spark):
    df = spark.range(40_000).select(
        F.lit("hot").alias("group"), (0.5 + F.rand(1) * 1e-9).alias("x")
    )
    partition_sizes = (
        assign_range_partitions(df, ["group", "x"])
        .groupBy(RANGE_PARTITION_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 40_000 / 5


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.create_scratch_folder(
        spark, "test"
    )


def test_checkpoint_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.checkpoint(spark.range(1))
