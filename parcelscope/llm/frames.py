"""Materialize intermediate tables in the shared scratch directory, and join results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from parcelscope.session import session_settings
from parcelscope.sources.files import Folder
from parcelscope.sources.scratch import materialize_to_parquet, get_scratch_root

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64

# A step's shuffle files are no longer needed once its result is written to the scratch directory.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Context manager for a job's intermediate tables, which survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = Folder(spark, get_scratch_root(spark))
        self._made: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self._made:
            self._shared.discard(name)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        self._made.append(self._shared.new_subfolder("step"))
        path = self._shared.path(f"{self._made[-1]}/rows")
        with session_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that persists for the lifetime of the application."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(df)


def document_key() -> dict[str, Column]:
    """Return a key that identifies documents even with null or duplicate ids. Only duplicate rows share a key."""
    return {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``document_key`` columns, followed by the given columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in document_key().items()), *columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left join a materialized lookup table, adding the matching row (or null) as the struct ``output_col``.

    ``on`` maps lookup columns to expressions over ``df``, compared with null-safe equality. The lookup table's size
    is estimated eagerly. Up to ``MAX_BROADCAST_BYTES`` it is broadcast to avoid shuffling the wide rows of ``df``.
    Otherwise both sides are shuffled, in a form that lets Spark split skewed partitions.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    if _estimate_memory_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        struct_df = F.broadcast(struct_df)
    return df.join(
        struct_df,
        [expr.eqNullSafe(F.col(output_col)[column]) for column, expr in on.items()],
        "left",
    )


def _estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the hash table size of a DataFrame with numeric, string, binary and numeric array columns."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            row_bytes += F.coalesce(F.array_size(field.name), F.lit(0)).cast("long") * 8
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
