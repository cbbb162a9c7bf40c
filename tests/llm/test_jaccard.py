"""Tests for the trie-based Jaccard join, using brute-force pairwise comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm.batches import lengths_to_offsets
from parcelscope.llm.frames import Workspace
from parcelscope.llm.jaccard import drop_near_duplicates, jaccard_join
from parcelscope.llm.tiles import ITEM_WEIGHT, TiledJoin
from parcelscope.llm.trie import OrderedSets, build_trie, find_similar_sets
from tests.comparing import assert_rows
from tests.llm.corpus import (
    components,
    create_documents_df,
    replace_random_words,
    is_similar,
    edge_case_rows,
    random_text,
    shingles,
)


def make_corpus() -> list[tuple]:
    """Build a corpus with a large near-duplicate cluster, a similarity chain, exact duplicates, boilerplate, and pairs at the threshold."""
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 30)
    numbered_words = [f"w{i}" for i in range(104)]
    texts = [
        replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(90)
    ] + [random_text(rng, 90)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 1))
    texts += [
        f"{boilerplate}\n{random_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    texts += [" ".join(numbered_words[:length]) for length in (104, 84, 67)]
    texts += [
        "Two Words",
        "two\twords",
        "two words É",
        "two words é",
        *(random_text(rng, 40) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base_text), *edge_case_rows()]


def brute_force_clusters(
    rows: list[tuple], n: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [shingles(text, n) for _, text in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]], percent)
    ]
    return [
        (
            rows[row_idx][0],
            len(shingle_sets[row_idx]),
            min({rows[member][0] for member in component} - {None}, default=None),
            sum(row_idx in edge for edge in edges),
        )
        for row_idx, component in enumerate(components(len(rows), edges))
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
    st.randoms(),
)
def test_trie_search_matches_brute_force_on_weighted_sets(sets, threshold_tenths, rng):
    weights = np.array([rng.randint(1, 5) for _ in range(8)])
    sizes = np.array(
        [weights[list(elements)].sum() + rng.randrange(3) for elements in sets]
    )
    ordered_sets = OrderedSets(
        lengths_to_offsets(list(map(len, sets))),
        np.concatenate(list(map(sorted, sets))),
        weights,
        sizes,
    )
    n_indexed = rng.randint(1, len(sets))
    matches = find_similar_sets(
        build_trie(ordered_sets, n_indexed),
        ordered_sets,
        0,
        Fraction(threshold_tenths, 10),
    )
    pairs = product(range(n_indexed), range(len(sets)))
    overlaps = {(a, b): weights[list(sets[a] & sets[b])].sum() for a, b in pairs}
    expected = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 10 * overlap >= threshold_tenths * (sizes[a] + sizes[b] - overlap)
    ]
    assert (
        sorted((set_idx, probe) for set_idx, probes in matches for probe in probes)
        == expected
    )


@pytest.mark.parametrize(
    ("n", "percent", "block_weight"), [(5, 80, 3000), (2, 50, 1 << 19)]
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, block_weight):
    joined_df = jaccard_join(
        create_documents_df(spark, make_corpus()),
        n,
        percent / 100,
        block_weight=block_weight,
    )
    assert_rows(joined_df, brute_force_clusters(make_corpus(), n, percent))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_corpus()
    docs_df = create_documents_df(spark, make_corpus())
    expected = [
        row
        for row, (doc_id, _, min_doc_id, _) in zip(rows, brute_force_clusters(rows))
        if doc_id == min_doc_id
    ]
    deduplicated_df = drop_near_duplicates(docs_df, block_weight=3000)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "_mark"),
        [(*row, "clash") for row in set(expected)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def items_with_hot_key(spark, n_items: int):
    return spark.range(n_items).selectExpr(
        "id item", "array(-1L, id) keys", "1 copies", "0 place", "0 weight"
    )


def test_hot_key_pairs_are_compared_once_in_bounded_tiles(spark):
    def link_all(tile):
        indices = np.arange(len(tile.labels))
        for resident_idx in range(tile.n_residents if len(indices) < 150 else 0):
            yield resident_idx, indices[tile.meets_here(resident_idx, indices)]

    with Workspace(spark) as workspace:
        link_counts_df = TiledJoin(
            workspace.table(items_with_hot_key(spark, 600)),
            link_all,
            workspace,
            50 * ITEM_WEIGHT,
        ).counted_links()
        assert_rows(
            link_counts_df.groupBy("component", "n_links").count().drop("component"),
            [(599, 600)],
        )


def test_connects_large_cluster_at_linear_cost_without_losing_bridge_edge(spark):
    n_items = 5000
    tile_row_count = spark.sparkContext.accumulator(0)

    def link_clique_with_bridge(tile):
        ids = tile.rows["item"].to_numpy()
        indices = np.arange(len(tile.labels))
        tile_row_count.add(len(ids))
        for resident_idx in range(tile.n_residents):
            has_edge = (np.maximum(ids, ids[resident_idx]) < n_items - 1) | (
                np.minimum(ids, ids[resident_idx]) == 0
            )
            yield resident_idx, indices[
                tile.meets_here(resident_idx, indices) & has_edge
            ]

    with Workspace(spark) as workspace:
        items = workspace.table(items_with_hot_key(spark, n_items))
        components_df = TiledJoin(
            items, link_clique_with_bridge, workspace, 50 * ITEM_WEIGHT
        ).components()
        assert_rows(
            components_df.groupBy("component").count().drop("component"), [(n_items,)]
        )
    # Comparing against all 100 blocks would replicate each item into about 100 tiles.
    assert tile_row_count.value < 12 * n_items
