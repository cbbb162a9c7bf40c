"""Shared runner and sinks for streaming jobs. Each job keeps its checkpoint and output table in one folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelscope.session import session_settings
from parcelscope.sources.stored import StoredTable

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SMALL_STATE_PARTITIONS = 4
# Keep unbounded state on disk and checkpoint only its changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. When rebuilt with the same folder, it resumes from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_large_state(self) -> StreamJob:
        """Use the RocksDB state store, without overriding settings already configured on the session."""
        defaults = {
            name: value
            for name, value in LARGE_STATE_SETTINGS.items()
            if not self.spark.conf.get(name, None)
        }
        return replace(self, settings={**self.settings, **defaults})

    def with_state_partitions(self, max_partitions: int) -> StreamJob:
        """Cap this job's shuffle partitions at ``max_partitions``.

        Each partition has a state store that is committed in every batch, and they are never coalesced.
        """
        num_partitions = min(
            max_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS))
        )
        return replace(
            self, settings={**self.settings, SHUFFLE_PARTITIONS: str(num_partitions)}
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments, such as ``processingTime="1 minute"``."""
        # A query copies the session config at startup, so the job's overrides are only needed until then.
        with session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def table_location(folder: str) -> str:
    """Return the path of a job's output table."""
    return f"{folder}/table"


def _build_stream_writer(
    stream_df: DataFrame, folder: str, output_mode: str
) -> DataStreamWriter:
    return stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )


def build_append_sink(stream_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends every row exactly once to a Parquet table."""
    spark = stream_df.sparkSession
    location = table_location(folder)
    writer = (
        _build_stream_writer(stream_df, folder, "append")
        .format("parquet")
        .option("path", location)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream_df.schema).parquet(location)
    )


def build_foreach_batch_sink(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes new or updated rows to ``process_batch``, which must be idempotent if the last batch is retried."""
    return StreamJob(
        stream_df.sparkSession,
        _build_stream_writer(stream_df, folder, "update").foreachBatch(process_batch),
        read_result,
    )


def build_overwrite_sink(aggregate_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that overwrites its table with the complete result of a small streaming aggregate after each batch."""
    table = StoredTable(
        aggregate_df.sparkSession, table_location(folder), schema=aggregate_df.schema
    )
    writer = _build_stream_writer(aggregate_df, folder, "complete").foreachBatch(
        lambda batch_df, _: table.overwrite(batch_df)
    )
    return StreamJob(
        aggregate_df.sparkSession, writer, table.read
    ).with_state_partitions(SMALL_STATE_PARTITIONS)
