"""Exact, distributed isotonic regression per group. A group does not have to fit in a single task."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import safe_divide, integer_divide
from parcelscope.operators.joins import union_by_name
from parcelscope.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    assign_range_partitions,
)

# Number of range partitions whose pooled blocks one task merges. A typical partition pools down to a few dozen blocks.
MERGE_FAN_IN = 64


def isotonic_rates(
    df: DataFrame,
    group_col: str,
    order_col: str,
    trials_col: str,
    successes_col: str,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Add a ``fitted`` column with the least-squares success rate that is non-decreasing in ``order_col``.

    ``df`` must have one row per ``group_col`` and ``order_col`` value. Adjacent violators can be pooled in any
    order, so each range partition is pooled independently and the resulting blocks are merged by tree reduction.
    """
    partitioned_df = assign_range_partitions(df, [group_col, order_col])
    max_partition_id = partitioned_df.agg(F.max(RANGE_PARTITION_COLUMN)).first()[0] or 0
    blocks_df = partitioned_df.select(
        group_col,
        order_col,
        trials_col,
        successes_col,
        RANGE_PARTITION_COLUMN,
        F.col(RANGE_PARTITION_COLUMN).alias("last_slice"),
    )

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, ignore_index=True)
        pooled: list[tuple[int, int, int, int]] = []
        for end, (trials, successes) in enumerate(
            zip(pdf[trials_col].tolist(), pdf[successes_col].tolist())
        ):
            start = end
            while pooled and pooled[-1][3] * trials >= successes * pooled[-1][2]:
                start, _, prev_trials, prev_successes = pooled.pop()
                trials = trials + prev_trials
                successes = successes + prev_successes
            pooled.append((start, end, trials, successes))
        starts, ends, block_trials, block_successes = map(list, zip(*pooled))
        end_partitions = pdf["last_slice"].to_numpy()[ends]
        return pdf.iloc[starts].assign(
            **{
                trials_col: block_trials,
                successes_col: block_successes,
                "last_slice": end_partitions,
            }
        )

    merge_width = 1
    while True:
        blocks_df = blocks_df.groupBy(
            group_col, integer_divide(RANGE_PARTITION_COLUMN, F.lit(merge_width))
        ).applyInPandas(pool_adjacent_violators, blocks_df.schema)
        if merge_width > max_partition_id:
            break
        merge_width *= fan_in

    # Replicate each block's rate to every partition it spans, sorted before its points so it can be forward-filled.
    block_rates_df = blocks_df.select(
        group_col,
        order_col,
        F.explode(F.sequence(RANGE_PARTITION_COLUMN, "last_slice")).alias(
            RANGE_PARTITION_COLUMN
        ),
        safe_divide(successes_col, trials_col).alias("fitted"),
    )
    fill_window = Window.partitionBy(group_col, RANGE_PARTITION_COLUMN).orderBy(
        order_col, F.asc_nulls_last("fitted")
    )
    return (
        union_by_name([partitioned_df, block_rates_df])
        .withColumn("fitted", F.max("fitted").over(fill_window))
        .where(F.col(trials_col).isNotNull())
        .drop(RANGE_PARTITION_COLUMN)
    )
