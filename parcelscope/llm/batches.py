"""Run NumPy code on text columns inside Spark tasks, in slices of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    Spark's default batch size suits short rows, and both the JVM and idle workers retain their largest buffers.
    The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS at the end of a task, since Python workers are reused."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(
    texts: pa.Array, *other_columns: pa.Array
) -> Iterator[list[pa.Array]]:
    """Yield aligned column slices holding about ``SLICE_BYTES`` of text each. Null texts become empty strings."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield [column[start:end] for column in (texts, *other_columns)]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns. ``func`` maps a slice to one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Multiple input columns arrive as a tuple, despite the type hint.
            columns = batch if isinstance(batch, tuple) else [batch]
            yield pa.concat_arrays(
                [func(*batch_slice) for batch_slice in iter_text_slices(*columns)]
            )
        release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)


def count_buckets(
    df: DataFrame, bucket_func: Callable[..., np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_func`` returns each bucket index across all rows. The first column must be the text.

    Each task aggregates its counts locally, and at most ``n_buckets`` totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_text_slices(*batch.columns):
                np.add.at(counts, bucket_func(*batch_slice), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonempty_buckets, "count": counts[nonempty_buckets]}
        )
        release_memory()

    configure_arrow_batch_size(df.sparkSession)
    bucket_counts = (
        df.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(column).to_numpy(
        zero_copy_only=False
    )
