"""Test marts and dashboard reports against hand-computed results."""

import pytest

from parcelscope.marts.orders import ColumnGroup, order_mart
from parcelscope.marts.sampling import (
    sample_cohort,
    get_earliest_orders,
    count_rows_per_key,
)
from parcelscope.marts.views import register_all_views
from parcelscope.plans import marts, models, reports
from parcelscope.plans.catalog import load_sql_definitions
from parcelscope.reports.hypotheses import category_pain
from parcelscope.reports.track_record import seller_track_record
from parcelscope.sources.schemas import CORE_TABLES
from parcelscope.sources.tables import read_tables
from tests.building import create_dataframe, make_order, write_tables
from tests.comparing import assert_matches_sql, assert_rows


def test_order_mart(spark, six_orders_dir):
    columns = "order_id delivery_days delay_days late_flag low_review_flag primary_category seller_state same_state"
    assert_rows(
        marts.order_mart(spark, six_orders_dir).select(*columns.split(), "total_gmv"),
        [
            ("o1", 5.5, -4.5, False, False, "books", "SP", 1.0, 110.0),
            ("o2", 10.25, 0.25, True, True, "books", "RJ", 1.0, 120.0),
            ("o3", 20.0, 0.0, False, False, "unknown", "unknown", 0.0, 5.0),
            ("o4", None, None, False, False, "unknown", "RJ", 0.0, 33.0),
            ("o5", None, None, False, False, None, None, None, 0.0),
            ("o6", 12.0, 2.0, False, False, "books", "SP", None, 22.0),
        ],
    )


def test_experience_mart_ignores_order_status(spark, six_orders_dir):
    mart_df = marts.order_experience_mart(spark, six_orders_dir)
    assert_rows(
        mart_df.select(
            "order_id",
            "delayed_flag",
            "delivery_experience_segment",
            "payment_types",
            "low_review_flag",
        ),
        [
            ("o1", 0, "fast_or_expected", "card", 0),
            ("o2", 1, "late", "card,coupon", 1),
            ("o3", 0, "slow_on_time", "bank_slip", 0),
            ("o4", None, "fast_or_expected", None, 0),
            ("o5", None, "fast_or_expected", None, None),
            ("o6", 1, "late", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            reports.executive_summary,
            [
                (
                    6,
                    4,
                    6,
                    2,
                    3,
                    3,
                    3,
                    2,
                    290,
                    250,
                    40,
                    78.3333,
                    3.375,
                    25,
                    25,
                    11.9167,
                    10.25,
                )
            ],
        ),
        (
            reports.monthly_orders_revenue,
            [("2018-01", 2, 230, 3.5, 0.5, 7.875), ("2018-02", 2, 38, 3.25, 0, 20)],
        ),
        (
            reports.payment_summary,
            [("card", 2, 210, 2.5), ("coupon", 1, 20, 1), ("bank_slip", 1, 5, 1)],
        ),
        (
            reports.route_summary,
            [(0, 2, 20, 0, 4, 30, 0), (1, 3, 8.6667, 0.6667, 10, 200, 66.6667)],
        ),
        (
            reports.top_categories,
            [
                ("books", 2, 2, 160, 22, 3.5, 0.5, 0.5),
                ("jogos", 1, 1, 40, 8, 2, 1, 1),
                ("unknown", 1, 1, 0, 5, 2.5, 0, 0),
            ],
        ),
        (
            reports.data_quality_summary,
            [(6, 6, 5, 6, 3, 3, 3, 0.3333, 0.3333, 0.1667, 0.3333)],
        ),
    ],
)
def test_dashboard_reports(spark, six_orders_dir, report, expected):
    assert_rows(report(spark, six_orders_dir), expected, ordered=True)


def test_model_frame_keeps_only_complete_orders(spark, six_orders_dir):
    model_df = models.model_frame(spark, six_orders_dir).select(
        "order_id", "freight_ratio", "same_state", "label"
    )
    assert_rows(model_df, [("o1", 0.1, "same_state", 0), ("o2", 0.2, "same_state", 1)])


def test_summaries_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    assert_rows(
        reports.executive_summary(spark, data_dir),
        [(0,) * 11 + (None,) * 6],
        ordered=True,
    )
    assert_rows(reports.data_quality_summary(spark, data_dir), [(0,) * 7 + (None,) * 4])


def test_views_differ_on_an_order_with_only_null_prices(spark, tmp_path):
    rows = {
        "orders": [make_order("o1")],
        "items": [("o1", None, None, None, None, None, None)],
    }
    register_all_views(read_tables(spark, write_tables(tmp_path, rows)))
    assert_rows(
        spark.sql("SELECT items_count, item_revenue FROM order_mart"), [(0, 0.0)]
    )
    assert_rows(
        spark.sql("SELECT items_count, revenue FROM order_mart_basic"), [(1, None)]
    )
    assert_rows(
        spark.sql(
            "SELECT count(*) FROM hypothesis_mart JOIN order_items USING (order_id)"
        ),
        [(1,)],
    )


def test_partial_mart_reads_only_required_tables(spark, six_orders_dir):
    input_files = order_mart(
        read_tables(spark, six_orders_dir), ColumnGroup.BASKET | ColumnGroup.REVIEWS
    ).inputFiles()
    filenames = {path.rsplit("/", 1)[1] for path in input_files}
    assert filenames == {
        "market_orders.parquet",
        "order_items.parquet",
        "order_reviews.parquet",
    }


def test_top_low_review_categories_requires_100_orders_and_breaks_ties_by_name(spark):
    order_counts = {"small": 99, "b": 100, "a": 147, None: 100}
    rows = [
        (1, 0, int(i < 49), 1.0, category, 3.0, 1.0)
        for category, count in order_counts.items()
        for i in range(count)
    ]
    schema = (
        "delivered int, late int, low_review int, freight double, primary_category string,"
        " review_score double, delivery_days double"
    )
    assert [
        row.primary_category
        for row in category_pain(create_dataframe(spark, rows, schema)).collect()
    ] == ["a", "b", None]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("max_top_k", [0, 100])
@pytest.mark.parametrize(("count", "expected"), [(2, "bz"), (4, "bcdz"), (9, "abcdz")])
def test_earliest_orders_break_ties_by_id_and_put_nulls_last(
    spark, tmp_path, max_top_k, count, expected
):
    purchase_dates = {
        "a": None,
        "z": "2020-01-01",
        "c": "2020-01-02",
        "b": "2020-01-02",
        "d": "2020-01-03",
    }
    data_dir = write_tables(
        tmp_path,
        {
            "orders": [
                make_order(order_id, purchase=date)
                for order_id, date in purchase_dates.items()
            ]
        },
    )
    earliest_df = get_earliest_orders(
        read_tables(spark, data_dir).orders, count, max_top_k
    )
    assert sorted(row.order_id for row in earliest_df.collect()) == list(expected)


def test_sample_cohort_preserves_schemas_and_is_idempotent(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir)
    sample = sample_cohort(tables, 50)
    assert all(sample[role].dtypes == tables[role].dtypes for role in CORE_TABLES)
    assert_rows(
        count_rows_per_key(sample_cohort(sample, 50)),
        count_rows_per_key(sample).collect(),
    )
    assert sample_cohort(tables, None) is tables


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("max_copied", [0, 10**9])
def test_track_record_matches_reference_sql_with_and_without_review_replication(
    spark, awkward_dir, max_copied
):
    tables = read_tables(spark, awkward_dir)
    track_record_df = seller_track_record(
        order_mart(tables, ColumnGroup.NONE), tables.items, tables.reviews, max_copied
    )
    assert_matches_sql(
        track_record_df, load_sql_definitions()["seller_track_record"], awkward_dir
    )
