"""Join and union helpers that avoid skewed tasks and cross joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. The false positive rate stays low up to several million keys, then rises.
BLOOM_FILTER_WORDS = 2**19


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join in a form that lets adaptive query execution split a hot key across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. A plain join does not qualify if an input was just grouped by
    the key, or if the result is grouped by the key afterwards. A null-safe join is planned on
    derived keys, so it always gets its own shuffles. Null keys match only if ``match_nulls`` is set.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(
            reduce(and_, (F.col(key).isNotNull() for key in keys))
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use before a highly selective join on a large table. Each key sets three bits in one word of a Bloom filter,
    so at most ``num_words`` rows are broadcast. The key must have the same type in both DataFrames.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    bit_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_by_name(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
