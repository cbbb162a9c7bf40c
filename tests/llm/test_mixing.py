"""Tests for source mixing, using iterative budget redistribution and brute-force subset sums as references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm.mixing import (
    bounded_knapsack,
    allocate_budget,
    mix_sources,
    repeat_copies,
    weights_by_name,
    round_robin_weights,
)
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text, words


def create_documents_with_source(spark, rows):
    return create_documents_df(spark, rows, ", source string")


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["Z"] * 20
        + ["a"] * 200
        + ["b"] * 300
        + ["é"] * 60
        + ["😀"] * 200
        + [None] * 200
    )
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(5000 + i, "the same length again", "b") for i in range(400)] + rows[
        20:220
    ]
    return (
        rows
        + [(*row, "odd") for row in edge_case_rows() if row[0] != 9003]
        + [(8000, None, "wordless")]
    )


def redistribute_budget(sizes: Counter, weights: dict, budget: float) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 9), max_size=5),
    st.integers(0, 300),
)
def test_knapsack_finds_closest_reachable_sum(histogram, budget):
    reachable_sums = {0}
    for length, count in histogram.items():
        reachable_sums = {
            total + length * n for total in reachable_sums for n in range(count + 1)
        }
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    selected_counts = bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(1)
    )
    assert (selected_counts <= counts).all() and lengths @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_allocates_large_budget_exactly_without_length_bias():
    lengths = np.arange(1, 20_001)
    counts = np.maximum(1, 10**11 // lengths**3)
    budget = int(0.37 * (lengths @ counts))
    selected_counts = allocate_budget(lengths, counts, budget, np.random.default_rng(1))
    assert lengths @ selected_counts == budget and (selected_counts <= counts).all()
    for bucket in np.split(np.arange(20_000), 4):
        assert selected_counts[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.37, abs=0.03
        )


@pytest.mark.usefixtures("many_slices")
def test_sources_meet_redistributed_targets_regardless_of_partitioning(spark):
    rows, sizes = make_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )

    def collect_mix(docs_df, seed=42):
        mixed_df = mix_sources(
            docs_df,
            round_robin_weights(5, 2, 1),
            budget_share=1.5,
            max_passes=2,
            seed=seed,
        )
        return mixed_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "_size",
            "copies",
            "taken",
        ).collect()

    mixed_rows = collect_mix(create_documents_with_source(spark, rows))
    expected = [
        (doc_id, name, len(words(text)), sizes[name], targets[name], "clash")
        for doc_id, text, name in rows
    ]
    assert_rows([row[:6] for row in mixed_rows], expected)
    assert {target == 2 * sizes[source] for source, target in targets.items()} == {
        True,
        False,
    }
    assert all(
        0 <= row.copies <= 2 and row.taken == row.copies * row.size
        for row in mixed_rows
    )
    for source, target in targets.items():
        assert sum(
            row.taken for row in mixed_rows if row.source == source
        ) == pytest.approx(target, abs=1)
    assert_rows(
        collect_mix(create_documents_with_source(spark, rows[::-1]).repartition(3)),
        mixed_rows,
    )
    assert set(collect_mix(create_documents_with_source(spark, rows), seed=1)) != set(
        mixed_rows
    )


def test_repeats_selected_documents_and_excludes_unweighted_sources(spark):
    long_text = "word " * 100_000
    rows = [
        (1, long_text, "books"),
        (2, "", "books"),
        (3, long_text * 2, "spam"),
        (4, "no source", None),
    ]
    mixed_df = repeat_copies(
        mix_sources(
            create_documents_with_source(spark, rows),
            weights_by_name({"books": 1}),
            max_passes=3,
        )
    )
    assert_rows(mixed_df.select("doc_id", "copy"), [(1, 1), (1, 2), (1, 3)])


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            create_documents_with_source(spark, []), round_robin_weights(1)
        ).collect()
        == []
    )
