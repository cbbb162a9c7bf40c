"""Test that streaming jobs match batch results, even with out-of-order rows and a reprocessed micro-batch."""

import random

import pytest

from parcelscope.functions.orders import DELIVERY_COL
from parcelscope.marts.orders import order_mart
from parcelscope.models.features import order_features
from parcelscope.models.logistic import LogisticModel
from parcelscope.models.training import TrainingSet
from parcelscope.sources.schemas import ALL_TABLES
from parcelscope.sources.scratch import checkpoint
from parcelscope.sources.tables import read_tables
from parcelscope.streaming import orders, reviews, sales, scoring
from parcelscope.streaming.job import build_foreach_batch_sink
from parcelscope.streaming.replay import replay_table
from tests.building import read_rows, write_rows
from tests.comparing import assert_rows

# Job name -> (streamed tables, job builder). Each builder takes the streams, the static tables and a job folder.
JOBS = {
    "stream_order_state": (
        ["updates"],
        lambda updates_df, tables, folder: orders.order_state(updates_df, folder),
    ),
    "stream_overdue_orders": (
        ["updates"],
        lambda updates_df, tables, folder: orders.overdue_orders(updates_df, folder),
    ),
    "stream_monthly_orders_revenue": (["updates"], orders.monthly_report),
    "stream_daily_delivery": (
        ["orders"],
        lambda orders_df, tables, folder: sales.delivery_counts(
            orders_df, tables.customers, folder
        ),
    ),
    "stream_payment_summary": (
        ["payments"],
        lambda payments_df, tables, folder: sales.running_payment_totals(
            payments_df, folder
        ),
    ),
    "stream_item_facts": (["items"], sales.enriched_items),
    "stream_review_dedup": (
        ["reviews"],
        lambda reviews_df, tables, folder: reviews.order_scores(reviews_df, folder),
    ),
    "stream_late_review_alerts": (
        ["orders", "reviews"],
        lambda orders_df, reviews_df, tables, folder: reviews.late_review_alerts(
            orders_df, reviews_df, folder
        ),
    ),
}
UPSERTING_JOBS = (
    "stream_order_state",
    "stream_overdue_orders",
    "stream_monthly_orders_revenue",
    "stream_review_dedup",
)


def catch_up(spark, data_dir: str, folder, table_names: list[str], build_job):
    streams = [
        spark.readStream.schema(ALL_TABLES[table_name].ddl).parquet(
            str(folder / table_name)
        )
        for table_name in table_names
    ]
    return build_job(
        *streams, read_tables(spark, data_dir), str(folder / "job")
    ).catch_up()


def run_with_restart(spark, data_dir: str, folder, table_names: list[str], build_job):
    """Simulate a failure between writing and committing the first micro-batch, then restart and return the result."""

    def ingest_half(half_index: int):
        for table_name in table_names:
            rows = read_rows(data_dir, table_name)
            random.Random(table_name).shuffle(rows)
            write_rows(
                folder / table_name / f"{half_index}.parquet",
                table_name,
                rows[half_index::2],
            )
        return catch_up(spark, data_dir, folder, table_names, build_job)

    ingest_half(0)
    for commit in (folder / "job" / "progress" / "commits").iterdir():
        commit.unlink()
    return ingest_half(1)


def test_risk_scoring_scores_each_order_exactly_once_after_restart(
    spark, small_dir, tmp_path
):
    tables = read_tables(spark, small_dir)
    features = scoring.StaticFeatures.of(tables)
    model = LogisticModel.fit(
        TrainingSet.of(
            checkpoint(features.training_frame(tables.orders, tables.reviews))
        )
    )

    def build_job(orders_df, _, folder):
        return scoring.risk_scores(orders_df, features, model, folder)

    expected_df = model.score(order_features(order_mart(tables), DELIVERY_COL)).select(
        "order_id", DELIVERY_COL, "probability"
    )
    assert_rows(
        run_with_restart(spark, small_dir, tmp_path, ["orders"], build_job),
        expected_df.collect(),
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path, files):
    for file_index in range(files):
        rows = [(f"o{i}", 1, "card", 1, 1) for i in range(30)]
        write_rows(
            tmp_path / "order_payments.parquet" / f"{file_index}.parquet",
            "payments",
            rows,
        )
    batch_sizes = []
    stream_df = replay_table(spark, str(tmp_path), "payments")
    build_foreach_batch_sink(
        stream_df,
        str(tmp_path / "job"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        lambda: None,
    ).catch_up()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 30 * files


def test_job_applies_state_store_settings_without_changing_session_conf(
    spark, six_orders_dir, tmp_path
):
    original_conf = spark.conf.getAll
    job = reviews.order_scores(
        replay_table(spark, six_orders_dir, "reviews", batches=1), str(tmp_path)
    )
    query = job.with_state_partitions(2).start(availableNow=True)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    state_metrics = query.lastProgress["stateOperators"][0]
    assert (
        state_metrics["numShufflePartitions"] == 2
        and "rocksdbPutCount" in state_metrics["customMetrics"]
    )
