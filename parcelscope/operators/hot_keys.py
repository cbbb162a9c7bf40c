"""Skew-resistant lookup joins that handle hot keys explicitly instead of relying on adaptive query execution (AQE).

AQE detects skewed partitions by compressed size, so it misses large numbers of identical rows, and it is not
available for every streaming query. Here hot keys are identified up front and their rows are spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1_000


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], most: int = MAX_HOT_KEYS
) -> dict[str, list]:
    """Return up to ``most`` non-null values per column, including all with a frequency above ``1 / most``.

    Runs in a single pass over the columns, with each task keeping a sketch of size ``most``.
    """
    frequent_items = df.freqItems(list(columns), 1 / most).first()
    return {
        name: sorted(set(values) - {None})
        for name, values in zip(columns, frequent_items)
    }


def skewed_lookup_join(
    df: DataFrame, dim_df: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Left join to a dimension table that is unique on ``key``. The result does not depend on ``hot_keys``.

    Dimension rows for the hot keys are broadcast. In the join to the remaining dimension rows, input rows with a
    hot or null key are salted with their input partition ID, which is stable across task retries.
    """
    if len(hot_keys) > MAX_HOT_KEYS:
        raise ValueError(
            f"At most {MAX_HOT_KEYS} hot keys can be broadcast, got {len(hot_keys)}"
        )
    is_hot = F.col(key).isin(list(hot_keys))
    needs_salt = is_hot | F.col(key).isNull()
    attributes = dim_df.drop(key).columns
    # Join on a (key, salt) struct; otherwise Spark turns the constant salt into a filter and does not shuffle on it.
    salt = F.when(needs_salt, F.spark_partition_id() + 1).otherwise(0)
    salted_key, dim_key = (
        F.struct(key, salt_expr.alias("salt")).alias("_salted")
        for salt_expr in (salt, F.lit(0))
    )
    keyed_dim_df = dim_df.select(dim_key, F.struct(*attributes).alias("_ordinary"))
    hot_dim_df = dim_df.where(is_hot).select(key, F.struct(*attributes).alias("_hot"))
    joined_df = (
        df.select("*", salted_key)
        .join(keyed_dim_df, "_salted", "left")
        .join(F.broadcast(hot_dim_df), key, "left")
    )
    match = F.coalesce("_ordinary", "_hot")
    return joined_df.select(
        *df.columns, *(match[name].alias(name) for name in attributes)
    )
