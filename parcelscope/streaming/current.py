"""Upsert the latest row per order from a streaming aggregate, at a cost that scales with batch size, not table size.

The target table is partitioned by day. Streaming state tracks every partition an order has belonged to, so a batch
reads only the partitions of its own orders and rewrites only those that change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.times import date_of
from parcelscope.sources.scratch import checkpoint
from parcelscope.sources.stored import Partition, StoredTable
from parcelscope.streaming.job import StreamJob, build_foreach_batch_sink

DAY, KNOWN_DAYS = "day", "known_days"


def day_of(timestamp_col: Column | str) -> Column:
    return date_of(timestamp_col).cast("string")


def collect_known_days(timestamp_col: str) -> Column:
    """Aggregate the distinct days of ``timestamp_col``, representing a null timestamp as an empty string."""
    return F.collect_set(F.coalesce(day_of(timestamp_col), F.lit(""))).alias(KNOWN_DAYS)


def daily_table(stream_df: DataFrame, location: str) -> StoredTable:
    """Return the day-partitioned target table for a stream with ``order_id``, ``DAY`` and ``KNOWN_DAYS``."""
    return StoredTable(
        stream_df.sparkSession, location, DAY, stream_df.drop(KNOWN_DAYS).schema
    )


def build_change_sink(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes changed orders to ``process_batch``. Each batch is checkpointed first to commit the state."""
    return build_foreach_batch_sink(
        stream_df,
        folder,
        lambda batch_df, batch_id: process_batch(checkpoint(batch_df), batch_id),
        read_result,
    ).with_large_state()


def merge_batch(
    table: StoredTable, changed: DataFrame, batch_id: int, keep: Column | None = None
) -> list[Partition]:
    """Upsert the changed orders, delete those that fail ``keep``, and return the rewritten partitions."""
    partitions = {
        row[0] or None
        for row in changed.select(F.explode(KNOWN_DAYS)).distinct().collect()
    }
    return table.upsert(
        changed.drop(KNOWN_DAYS),
        ["order_id"],
        batch_id=batch_id,
        within=partitions,
        keep=keep,
    )
