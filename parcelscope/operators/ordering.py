"""Running totals, ranks and exact quantiles over groups of any size.

A window processes a whole group in one task, and ``percentile`` holds a whole group in memory. This module
instead splits the sorted rows into range partitions of roughly equal size, so a large group spans many.
Windows run within a partition, and only per-partition subtotals are exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import (
    null_as_zero,
    safe_divide,
    total,
    integer_divide,
)
from parcelscope.operators.joins import lookup
from parcelscope.sources.scratch import checkpoint

RANGE_PARTITION_COLUMN = "slice"


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``slice`` column with a partition ID that is non-decreasing in ``order_by``. Ties share a partition.

    Spark determines range boundaries by sampling, so the result is checkpointed to give all consumers the
    same boundaries.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )


def join_boundary_groups(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join a per-group, per-partition summary to groups that span range partitions; other groups get nulls.

    Only a partition's first and last group can cross its boundaries, so at most two rows per partition are broadcast.
    """
    boundary_groups_df = (
        summary_df.withColumn("_slices", F.count("*").over(Window.partitionBy(*by)))
        .where(F.col("_slices") > 1)
        .drop("_slices")
    )
    return lookup(
        df,
        F.broadcast(boundary_groups_df),
        [*by, RANGE_PARTITION_COLUMN],
        match_nulls=True,
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before`` and ``<amount>_total`` per amount column. Amounts must be non-null exact numerics.

    The first sums the rows of the same ``by`` group that sort strictly earlier; the second sums the whole
    group. Ties are processed in one task, so pre-aggregate them or end ``order_by`` with an ID as a tiebreaker.
    """
    partitioned_df = assign_range_partitions(df, [*by, *order_by])

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_partition_sums = {
        f"_{name}_carried": F.sum(name).over(preceding_window) for name in amount_cols
    }
    cross_partition_sums |= {
        f"_{name}_overall": F.sum(name).over(group_window) for name in amount_cols
    }
    subtotals_df = partitioned_df.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    joined_df = join_boundary_groups(
        partitioned_df,
        subtotals_df.withColumns(cross_partition_sums).drop(*amount_cols),
        by,
    )

    partition_window = Window.partitionBy(*by, RANGE_PARTITION_COLUMN).orderBy(
        *order_by
    )
    running_window = partition_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ties_window = partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    unbounded_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {}
    for name in amount_cols:
        output_cols[f"{name}_before"] = (
            null_as_zero(f"_{name}_carried")
            + F.sum(name).over(running_window)
            - F.sum(name).over(ties_window)
        )
        output_cols[f"{name}_total"] = F.coalesce(
            f"_{name}_overall", F.sum(name).over(unbounded_window)
        )
    return joined_df.withColumns(output_cols).drop(
        RANGE_PARTITION_COLUMN, *cross_partition_sums
    )


def equal_frequency_bin(amount_col: str, num_bins: int) -> Column:
    """Return the zero-based index of the equal-frequency bin in which a ``running_totals`` row starts."""
    return integer_divide(
        F.col(f"{amount_col}_before") * num_bins, f"{amount_col}_total"
    ).cast("int")


def summarise_with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    means: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with exact, linearly interpolated quantiles of ``value``, ignoring nulls.

    ``sums`` and ``means`` are aggregated together with the value counts, so the input is computed only once.
    """
    sums, means = sums or {}, means or {}
    value_counts_df = df.groupBy(*by, value).agg(
        F.count(value).alias("_rows"),
        *(
            F.sum(column).alias(f"_{name}_sum")
            for name, column in {**sums, **means}.items()
        ),
        *(F.count(column).alias(f"_{name}_count") for name, column in means.items()),
    )
    return (
        running_totals(value_counts_df, by, [value], ["_rows"])
        .groupBy(*by)
        .agg(
            *(total(f"_{name}_sum").alias(name) for name in sums),
            *(
                safe_divide(F.sum(f"_{name}_sum"), F.sum(f"_{name}_count")).alias(name)
                for name in means
            ),
            *(
                _interpolate_quantile(value, probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def _interpolate_quantile(value: str, probability: float) -> Column:
    position = (F.col("_rows_total") - 1) * probability
    first_rank = F.col("_rows_before")
    last_rank = F.col("_rows_before") + F.col("_rows") - 1
    lower = F.max(
        F.when(F.floor(position).between(first_rank, last_rank), F.col(value))
    )
    upper = F.max(F.when(F.ceil(position).between(first_rank, last_rank), F.col(value)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
