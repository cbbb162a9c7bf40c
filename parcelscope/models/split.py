"""Seeded stratified splits with exact counts per label, which ``randomSplit`` and ``sampleBy`` only approximate."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import integer_divide

SEED = 42
TEST_SPLIT_DENOMINATOR = 5

_LOWEST_DRAW, _HIGHEST_DRAW = -(2**63), 2**63 - 1


def is_training() -> Column:
    return F.col("split") == "train"


def split_sizes(
    df: DataFrame, test_denominator: int = TEST_SPLIT_DENOMINATOR
) -> DataFrame:
    """Compute ``train_rows`` and ``test_rows`` per label, rounding the test size up and preserving label proportions."""
    global_window = Window.partitionBy()
    label_count = F.col("count")
    is_positive = F.col("label") == 1
    total_count = F.sum(label_count).over(global_window)
    positive_count = (
        F.sum(F.when(is_positive, label_count).otherwise(0))
        .over(global_window)
        .cast("decimal(19,0)")
    )
    test_size = integer_divide(
        total_count + (test_denominator - 1), F.lit(test_denominator)
    )
    test_positive_count = integer_divide(
        positive_count * test_size * 2 + total_count, total_count * 2
    )
    test_label_count = F.when(is_positive, test_positive_count).otherwise(
        test_size - test_positive_count
    )
    counts_df = df.groupBy("label").count().withColumn("test_rows", test_label_count)
    return counts_df.select(
        "label", (label_count - F.col("test_rows")).alias("train_rows"), "test_rows"
    )


def class_weights(sizes_df: DataFrame) -> DataFrame:
    """Compute balanced class weights, so every label has the same total training weight."""
    global_window = Window.partitionBy()
    weight = F.sum("train_rows").over(global_window) / (
        F.col("train_rows") * F.count("*").over(global_window)
    )
    return sizes_df.where(F.col("train_rows") > 0).select(
        "label", "train_rows", weight.alias("weight")
    )


def stratified_split(
    df: DataFrame, test_denominator: int = TEST_SPLIT_DENOMINATOR, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is ``test`` for the orders with the smallest seeded hashes within each label.

    This scans the input twice, so pass a materialised DataFrame.
    """
    sizes = split_sizes(df, test_denominator).collect()
    label_counts = {row.label: row.train_rows + row.test_rows for row in sizes}
    is_test = _is_sampled(
        df, {row.label: row.test_rows for row in sizes}, label_counts, seed
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def stratified_sample(
    df: DataFrame, label_counts: Mapping[int, int], sample_size: int, seed: int
) -> DataFrame:
    """Return a seeded sample of ``sample_size`` orders stratified by label, or all orders if there are fewer."""
    if sample_size < 2:
        raise ValueError("A sample needs room for both labels")
    total_count = sum(label_counts.values())
    if total_count <= sample_size:
        return df
    positive_quota = min(
        max(round(sample_size * label_counts[1] / total_count), 1), sample_size - 1
    )
    return df.where(
        _is_sampled(
            df, {0: sample_size - positive_quota, 1: positive_quota}, label_counts, seed
        )
    )


def _is_sampled(
    df: DataFrame, quotas: Mapping[int, int], label_counts: Mapping[int, int], seed: int
) -> Column:
    """Build a predicate that selects, per label, the ``quotas[label]`` orders with the smallest seeded hashes.

    Only the cutoff hash of each label has to be computed; the predicate itself is a comparison with no shuffle.
    """
    row_hash = F.xxhash64(F.lit(seed), "order_id")
    quotas = {label: quota for label, quota in quotas.items() if quota > 0}
    # Hashes below the cutoff's lower bound are aggregated into one row; those above its upper bound are filtered out.
    lower_bound, upper_bound = (
        _value_for_label(
            {
                label: _hash_cutoff_bound(quota, label_counts[label], sign)
                for label, quota in quotas.items()
            }
        )
        for sign in (-1, +1)
    )
    cutoffs_df = (
        df.where(row_hash <= upper_bound)
        .groupBy("label", F.greatest(row_hash, lower_bound).alias("draw"))
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy("label").orderBy("draw"))
        )
        .where(F.col("rank") - F.col("count") < _value_for_label(quotas))
        .groupBy("label")
        .agg(F.max("draw"))
    )
    return row_hash <= _value_for_label(dict(cutoffs_df.collect()))


def _hash_cutoff_bound(quota: int, row_count: int, sign: int) -> int:
    """Return a lower (``sign=-1``) or upper (``sign=+1``) confidence bound on the cutoff hash.

    Hashes are uniform, so by Hoeffding's inequality the cutoff lies within ``5 * sqrt(row_count)`` ranks of its
    expected position, with a failure probability below 1e-21.
    """
    quantile = (quota + sign * (5 * math.sqrt(row_count) + 1)) / row_count
    return max(_LOWEST_DRAW, min(_HIGHEST_DRAW, _LOWEST_DRAW + int(quantile * 2**64)))


def _value_for_label(values_by_label: Mapping[int, int]) -> Column:
    return (
        F.when(F.col("label") == 1, values_by_label.get(1))
        .otherwise(values_by_label.get(0))
        .cast("long")
    )
