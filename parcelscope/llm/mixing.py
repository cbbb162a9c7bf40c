"""Mix sources to target weights, filling each source's word budget by solving a subset-sum problem.

Each source is included in full as many times as its target allows. For the remaining budget, documents are counted
by exact length, a bounded knapsack over that histogram sets a quota per length, and a seeded hash selects the
documents. No task needs more of a source than its histogram, and ranking does not shuffle the document text.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.random import Generator, default_rng
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.frames import (
    Workspace,
    materialize,
    unique_column_name,
    lookup_join,
)
from parcelscope.llm.words import WORD_PATTERN
from parcelscope.operators.joins import lookup
from parcelscope.operators.ordering import running_totals

# Words of each budget reserved for the knapsack. The rest is allocated proportionally across document lengths.
KNAPSACK_WORDS = 1 << 16


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(weight_map.cast("map<string, double>"), F.col("source")),
        F.lit(default),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted in code-point order with nulls last."""
    return F.array(*map(F.lit, weights))[F.col("source_rank") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds ``size`` (word count), the source's ``source_size`` and ``target``, ``copies``, and ``taken`` (words included).

    ``weight`` may reference ``source``, ``source_size`` and ``source_rank``. The budget is ``budget_share`` times the
    total word count, split across sources by weight. Each target is capped at ``max_passes`` times the source's
    size, and the excess is redistributed to the other sources.

    A null source is treated as its own source. Documents without words get no copies. Duplicate rows are all
    counted and are sampled together. The result is deterministic for the same rows and seed.
    """
    size_col, hash_col, dup_col, plan_col = (
        unique_column_name(docs, name)
        for name in ("_size", "_draw", "_repeat", "_plan")
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    hashed = docs.withColumns(
        {size_col: word_count, hash_col: F.xxhash64(F.lit(seed), "doc_id", "text")}
    )
    unit_keys = {
        "source": F.col("source"),
        "size": F.col(size_col),
        "draw": F.col(hash_col),
    }

    with Workspace(docs.sparkSession) as workspace:
        # Group duplicate rows into one sampling unit whose length is their combined word count.
        grouped = hashed.groupBy(
            *(expr.alias(name) for name, expr in unit_keys.items())
        )
        units = workspace.table(
            grouped.agg(F.count("*").alias("rows"), F.sum(size_col).alias("length"))
        )
        histogram = workspace.table(units.groupBy("source", "length").count())
        quotas = workspace.table(
            _compute_quotas(
                histogram,
                _compute_source_targets(
                    histogram, weight, budget_share, max_passes, workspace
                ),
                seed,
            )
        )
        plans = materialize(_with_sampling_cutoffs(quotas, units))
        duplicates = materialize(units.where(F.col("rows") > 1))

    joined = lookup_join(hashed, duplicates, unit_keys, dup_col)
    unit_length = F.coalesce(F.col(dup_col)["length"], F.col(size_col))
    is_sampled = F.coalesce(
        F.col(hash_col) <= F.col(plan_col)["last_draw"], F.lit(False)
    )
    copies = F.when(
        F.col(size_col) > 0, F.col(plan_col)["passes"] + is_sampled.cast("long")
    ).otherwise(0)
    new_columns = {
        "size": F.col(size_col),
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
    }
    return (
        lookup_join(
            joined, plans, {"source": F.col("source"), "length": unit_length}, plan_col
        )
        .withColumns(
            new_columns | {"copies": copies, "taken": copies * F.col(size_col)}
        )
        .drop(size_col, hash_col, dup_col, plan_col)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``copy`` number."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return mixed.withColumn("copy", F.explode(copy_numbers))


def _compute_source_targets(
    histogram: DataFrame,
    weight: Column,
    budget_share: float,
    max_passes: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute each source's size and allocate its target word count by water-filling.

    Sources reach their cap in order of size per unit weight. For any number of sources assumed to be capped, the
    remaining words per unit weight are a lower bound on the true level, so the level is the maximum of these bounds.
    """
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("length") * F.col("count")).alias("source_size")
    )
    ranked = running_totals(
        sizes.withColumn("one", F.lit(1)),
        [],
        [F.asc_nulls_last("source")],
        ["one", "source_size"],
    )
    sources = workspace.table(
        ranked.withColumnRenamed("one_before", "source_rank").select(
            "source",
            "source_size",
            (F.col("source_size_total") * float(budget_share)).alias("budget"),
            F.greatest(weight, F.lit(0)).cast("decimal(27, 12)").alias("weight"),
        )
    )
    size_per_weight = F.col("source_size") / F.col("weight").cast("double")
    weighted_sources = sources.where(F.col("weight") > 0).withColumn(
        "fullness", size_per_weight
    )
    cumulative = running_totals(
        weighted_sources, [], ["fullness", "source"], ["source_size", "weight"]
    )
    uncapped_weight = (F.col("weight_total") - F.col("weight_before")).cast("double")
    level = cumulative.agg(
        F.max(
            F.try_divide(
                F.col("budget") - max_passes * F.col("source_size_before"),
                uncapped_weight,
            )
        )
    )
    target = F.least(
        F.col("weight").cast("double") * (level.first()[0] or 0.0),
        F.col("source_size") * max_passes,
    )
    return sources.select("source", "source_size", target.alias("target"))


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source and length, compute the full ``passes`` and the ``quota`` of documents given one extra copy."""
    target_words = F.round("target").cast("long")
    remaining = F.coalesce(F.try_mod(target_words, "source_size"), F.lit(0))
    passes = F.coalesce(
        F.round(F.try_divide(target_words - remaining, "source_size")).cast("long"),
        F.lit(0),
    )
    budgets = targets.withColumns(
        {
            "passes": passes,
            "remaining": remaining,
            "seed": F.xxhash64(F.lit(seed), "source"),
        }
    )
    joined = lookup(histogram, budgets, ["source"], match_nulls=True)

    def allocate_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("length")
        lengths = table["length"].to_numpy()
        counts = table["count"].to_numpy()
        budget = table["remaining"][0].as_py()
        quotas = allocate_budget(
            lengths, counts, budget, default_rng(abs(table["seed"][0].as_py()))
        )
        return table.append_column("quota", pa.array(quotas))

    return joined.groupBy("source").applyInArrow(
        allocate_source_quotas, joined.schema.toNullable().add("quota", "long")
    )


def _with_sampling_cutoffs(quotas: DataFrame, units: DataFrame) -> DataFrame:
    """Convert each quota to an inclusive cutoff on the sampling hash. Skewed lengths are ranked across many tasks."""
    unit_hashes = units.select("source", "length", "draw", F.lit(1).alias("one"))
    ranked = running_totals(
        unit_hashes, ["source", "length"], ["draw"], ["one"]
    ).select(
        "source",
        "length",
        (F.col("one_before") + 1).alias("quota"),
        F.col("draw").alias("last_draw"),
    )
    plans = lookup(quotas, ranked, ["source", "length", "quota"], match_nulls=True)
    return plans.select(
        "source", "length", "source_size", "target", "passes", "last_draw"
    )


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: Generator
) -> np.ndarray:
    """Return how many documents of each length to sample so that their total length meets or is close to the budget.

    All but ``KNAPSACK_WORDS`` of the budget is filled by sampling the same fraction of every length with randomised
    rounding, which preserves the source's length distribution. The knapsack then fills the remainder, exactly if
    the unselected documents allow it.
    """
    counts = np.where(lengths > 0, counts, 0)
    proportional_budget = max(0, budget - KNAPSACK_WORDS)
    fractions, floor_counts = np.modf(
        counts * min(1.0, proportional_budget / max(1, lengths @ counts))
    )
    quotas = floor_counts.astype(np.int64)

    fractional_indices = np.flatnonzero(fractions)
    odds = fractions[fractional_indices] / (1 - fractions[fractional_indices])
    round_up_order = fractional_indices[
        np.argsort(rng.logistic(size=len(odds)) - np.log(odds))
    ]
    quotas[
        round_up_order[
            np.cumsum(lengths[round_up_order]) <= proportional_budget - lengths @ quotas
        ]
    ] += 1
    return quotas + bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: Generator
) -> np.ndarray:
    """Select up to ``counts`` items of each length so the total is closest to the budget. Ties go to the lower total.

    Each count is split into bundles of 1, 2, 4 and so on (binary splitting), which are tried in random order. The DP
    table stores the bundle that first reached each sum, and only extends to the budget plus one document length.
    """
    bundles = []
    for index in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining = min(counts[index], budget // lengths[index] + 1)
        bundle_size = 1
        while remaining > 0:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    bundles = rng.permutation(bundles)

    reachable = np.zeros(
        budget + max((lengths[index] for index, _ in bundles), default=0) + 1, bool
    )
    reachable[0], backpointers = True, np.zeros(len(reachable), np.int32)
    for bundle_idx, (index, bundle_size) in enumerate(bundles):
        bundle_words = lengths[index] * bundle_size
        new_sums = (
            np.flatnonzero(reachable[:-bundle_words] & ~reachable[bundle_words:])
            + bundle_words
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros(len(lengths), np.int64)
    total = sums[np.argmin(np.abs(sums - budget))]
    while total:
        index, bundle_size = bundles[backpointers[total]]
        selected_counts[index] += bundle_size
        total -= lengths[index] * bundle_size
    return selected_counts
