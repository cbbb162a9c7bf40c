"""Jobs on the review stream.

A duplicate or a join match may arrive arbitrarily late, so the state of these jobs grows with their input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.orders import (
    DELIVERY_COL,
    delay_days,
    is_late,
    is_low_review,
)
from parcelscope.functions.times import date_of, days_between
from parcelscope.marts.rollups import aggregate_per_order
from parcelscope.streaming.current import (
    DAY,
    KNOWN_DAYS,
    daily_table,
    day_of,
    collect_known_days,
    merge_batch,
    build_change_sink,
)
from parcelscope.streaming.job import StreamJob, build_append_sink, table_location

ALERT_DAYS = 30

ANSWER_TIMESTAMP = "review_answer_timestamp"


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming ``dropDuplicates`` has no map-side combine, so each Arrow batch is deduplicated before
    the shuffle to keep heavily duplicated rows from skewing one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def order_scores(reviews: DataFrame, folder: str) -> StreamJob:
    """Build a job that averages each order's score over its distinct reviews. Comments are stored in state as hashes."""
    hashed_reviews_df = reviews.withColumn(
        "review_comment_message", F.unhex(F.sha2("review_comment_message", 256))
    )
    scores_df = aggregate_per_order(
        _deduplicate_stream(hashed_reviews_df.where(F.col("order_id").isNotNull())),
        answers=F.count("*"),
        review_score=F.avg("review_score"),
        low_review_flag=is_low_review(F.avg("review_score")),
        last_answered_at=F.max(ANSWER_TIMESTAMP),
        **{
            DAY: day_of(F.max(ANSWER_TIMESTAMP)),
            KNOWN_DAYS: collect_known_days(ANSWER_TIMESTAMP),
        },
    )
    table = daily_table(scores_df, table_location(folder))
    return build_change_sink(
        scores_df, folder, partial(merge_batch, table), lambda: table.read().drop(DAY)
    )


def late_review_alerts(
    orders: DataFrame, reviews: DataFrame, folder: str, window_days: int = ALERT_DAYS
) -> StreamJob:
    """Build a job that emits one alert per distinct low review submitted within ``window_days`` of a late delivery.

    The join key combines the order ID with a time bucket of that length, which reduces skew by
    spreading the reviews of a hot order across tasks.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(date_of(timestamp_col)) / window_days)

    late_orders_df = orders.where(is_late()).select(
        "order_id",
        DELIVERY_COL,
        delay_days().alias("delay_days"),
        F.explode(
            F.sequence(time_bucket(DELIVERY_COL) - 1, time_bucket(DELIVERY_COL) + 1)
        ).alias("period"),
    )
    low_reviews_df = _deduplicate_stream(
        reviews.where(is_low_review())
        .select("order_id", ANSWER_TIMESTAMP, "review_score")
        .dropna()
    )
    low_reviews_df = low_reviews_df.withColumn("period", time_bucket(ANSWER_TIMESTAMP))
    matched_df = late_orders_df.join(low_reviews_df, ["order_id", "period"]).where(
        F.abs(days_between(DELIVERY_COL, ANSWER_TIMESTAMP)) <= window_days
    )
    answered_before_delivery = (F.col(ANSWER_TIMESTAMP) < F.col(DELIVERY_COL)).alias(
        "answered_before_delivery"
    )
    alerts_df = matched_df.select(
        "order_id",
        ANSWER_TIMESTAMP,
        "review_score",
        "delay_days",
        answered_before_delivery,
    )
    return build_append_sink(alerts_df, folder).with_large_state()
