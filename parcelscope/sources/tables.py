"""The input tables shared by all marts and jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.schemas import ALL_TABLES


class Tables:
    """The marketplace tables by logical name. Each is loaded lazily, so unused tables incur no file listing."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    translation: DataFrame
    updates: DataFrame
    scores: DataFrame
    uploads: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Wrap DataFrames from any source, such as catalog tables."""
        return cls(dataframes.__getitem__)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(
            lambda table_name: (
                overrides[table_name] if table_name in overrides else self[table_name]
            )
        )

    def __getitem__(self, table_name: str) -> DataFrame:
        return self._open_table(table_name)

    def __getattr__(self, table_name: str) -> DataFrame:
        if table_name not in ALL_TABLES:
            raise AttributeError(table_name)
        return self[table_name]


def parquet_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{ALL_TABLES[table_name].name}.parquet"


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read tables from a directory with one ``<name>.parquet`` file or subdirectory per table."""
    return Tables(
        lambda name: spark.read.schema(ALL_TABLES[name].ddl).parquet(
            parquet_path(data_dir, name)
        )
    )
