"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

1. Identical n-gram sets are deduplicated.
2. A prefilter prunes sets that have too many n-grams unique to them to reach the threshold. Sampling a fixed
   fraction of the hash space is enough to rule out most sets, and the rest become candidates.
3. Candidate n-grams are ordered globally, rarest first. N-grams that occur in exactly the same sets are collapsed
   into one weighted token, so a passage shared by two documents is compared in one step.
4. The ordered sets are indexed in one prefix tree per block. Similar sets share a token in their prefixes, so each
   set probes only the trees that contain one of its prefix tokens.

N-grams and tokens are represented by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.measures import null_as_zero
from parcelscope.llm.batches import lists, to_struct_array, make_text_udf, unpack_lists
from parcelscope.llm.frames import (
    Workspace,
    document_key,
    select_with_document_key,
    materialize,
    unique_column_name,
    lookup_join,
)
from parcelscope.llm.tiles import BLOCK_WEIGHT, Tile, TiledJoin
from parcelscope.llm.trie import OrderedSets, build_trie, find_similar_sets
from parcelscope.llm.words import WordBatch, deduplicate_runs, filter_runs, digest_runs
from parcelscope.operators.joins import lookup

# The prefilter samples this multiple of the largest fraction of unshared n-grams that a matching set can have.
PREFILTER_MARGIN = Fraction(3, 2)


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each input row.

    Each text is ASCII-lowercased and converted to its set of word n-grams; a text with fewer than ``n`` words is a
    single shingle. Two rows, including duplicates, are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest non-null id in the connected component. Null texts and texts without words are
    never linked. Other columns are ignored.

    Counting requires enumerating every link between distinct texts. Without it, a very large cluster of
    near-duplicates costs about as much as the same number of documents in small clusters.
    """
    return _assign_components(docs, n, threshold, count_links, block_weight).drop(
        "text_key", "leads"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep only the document with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Ties on that id are broken by a hash of the row contents. Documents without words are always kept.
    """
    components = _assign_components(docs, n, threshold, False, block_weight).dropna(
        subset="leads"
    )
    key_counts = components.groupBy("doc_id", "text_key", "leads").count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )
    marker_col = unique_column_name(docs, "_mark")
    marked_docs = lookup_join(docs, duplicate_keys, document_key(), marker_col)
    unique_docs = marked_docs.where(F.col(marker_col).isNull()).drop(marker_col)
    if duplicate_keys.where("leads").isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy(marker_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = marked_docs.where(F.col(marker_col)["leads"]).withColumn(
        marker_col, F.row_number().over(dedup_window)
    )
    return unique_docs.union(ranked.where(F.col(marker_col) == 1).drop(marker_col))


def _assign_components(
    docs: DataFrame, n: int, threshold: float, count_links: bool, block_weight: int
) -> DataFrame:
    """Compute the ``jaccard_join`` result with the extra columns ``text_key`` and ``leads``.

    ``leads`` indicates whether the row is its component's representative, and is null for singletons.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with Workspace(docs.sparkSession) as workspace:
        sketch_udf = make_text_udf(
            partial(_compute_sketches, n, min_similarity),
            "digest binary, size long, sample array<long>",
        )
        sketches = workspace.table(
            select_with_document_key(docs, sketch_udf("text").alias("sketch")).select(
                "doc_id", "text_key", "sketch.*"
            )
        )
        sets = workspace.table(_prefilter_sets(sketches, min_similarity))
        shingles = _compute_full_shingle_sets(
            docs,
            sets.where("may_link").select("item", "leader.doc_id", "leader.text_key"),
            n,
            workspace,
        )
        tiled_join = TiledJoin(
            workspace.table(_build_ordered_sets(shingles, sets, min_similarity)),
            partial(_find_similar_pairs, min_similarity),
            workspace,
            block_weight,
        )
        labeled_sets = sets.join(
            tiled_join.counted_links() if count_links else tiled_join.components(),
            "item",
            "left",
        )

        has_component = F.col("component").isNotNull()
        representatives = (
            labeled_sets.where(has_component)
            .groupBy("component")
            .agg(F.min("leader").alias("first"))
        )
        assignments = lookup(
            labeled_sets.where(has_component | (F.col("copies") > 1)),
            representatives,
            ["component"],
        ).drop("size")
        representative = F.coalesce("first", "leader")
        link_count_cols = (
            [
                (null_as_zero("n_links") + null_as_zero(F.col("copies") - 1)).alias(
                    "n_links"
                )
            ]
            if count_links
            else []
        )
        return materialize(
            lookup(sketches, assignments, ["digest"]).select(
                "doc_id",
                "text_key",
                F.col("size").alias("n_shingles"),
                F.coalesce(representative["doc_id"], "doc_id").alias("component_id"),
                *link_count_cols,
                (representative == _representative_sort_key()).alias("leads"),
            )
        )


def _representative_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def _meets_min_overlap(overlap: Column, least: Fraction) -> Column:
    """Check whether ``overlap`` shared n-grams could let a set reach the minimum similarity ``least``."""
    return overlap * least.denominator >= F.col("size") * least.numerator


def _shingle_sets(n: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))
    return deduplicate_runs(
        *words.shingles(words.bounds[:-1], np.diff(words.bounds), n)
    )


def _compute_sketches(n: int, least: Fraction, texts: pa.Array) -> pa.Array:
    """Return each set's digest, its size, and its n-grams within the prefilter's sampled hash range."""
    bounds, hashes = _shingle_sets(n, texts)
    is_sampled = hashes.view(np.uint64) <= int(
        min(1, PREFILTER_MARGIN * (1 - least)) * (2**64 - 1)
    )
    sample = lists(*filter_runs(bounds, hashes, is_sampled))
    return to_struct_array(
        digest=digest_runs(bounds, hashes), size=np.diff(bounds), sample=sample
    )


def _prefilter_sets(sketches: DataFrame, least: Fraction) -> DataFrame:
    """Return each distinct set with its ``copies``, representative ``leader``, new ``item`` id and ``may_link`` flag.

    N-grams reference their set by a 64-bit hash of its digest. On a hash collision, neither set is pruned.
    """
    keyed_sketches = sketches.where(F.col("size") > 0).withColumn(
        "owner", F.xxhash64("digest")
    )
    by_shingle = keyed_sketches.select(
        "owner", F.explode("sample").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).where("owner = last")
    n_unshared = F.when(
        F.count("*").over(Window.partitionBy("owner")) == 1, F.col("private")
    )
    return (
        keyed_sketches.groupBy("owner", "digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(_representative_sort_key()).alias("leader"),
        )
        .join(
            unshared.groupBy("owner").agg(F.count("*").alias("private")),
            "owner",
            "left",
        )
        .withColumn(
            "may_link",
            _meets_min_overlap(F.col("size") - null_as_zero(n_unshared), least),
        )
        .withColumn("item", F.monotonically_increasing_id())
        .drop("owner", "private")
    )


def _compute_full_shingle_sets(
    docs: DataFrame, candidates: DataFrame, n: int, workspace: Workspace
) -> DataFrame:
    """Compute the ``shingles`` of each candidate ``item``. The result is shuffled only if it needs deduplicating."""
    shingle_udf = make_text_udf(
        lambda texts: lists(*_shingle_sets(n, texts)), "array<long>"
    )
    candidate_docs = lookup_join(
        docs.select("doc_id", "text"), candidates, document_key(), "set"
    ).where(F.col("set").isNotNull())
    shingles = workspace.table(
        candidate_docs.select("set.item", shingle_udf("text").alias("shingles"))
    )
    return (
        shingles
        if shingles.count() == candidates.count()
        else workspace.table(shingles.dropDuplicates(["item"]))
    )


def _build_ordered_sets(
    shingles: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Convert each set's shared n-grams to globally ordered, weighted tokens for a ``TiledJoin``.

    The entire overlap of two similar sets lies at or after their first shared token, so ``keys`` holds the tokens
    with enough suffix weight. Near-duplicates agree on the tokens after that prefix, which determine ``place``.
    """
    postings = shingles.select("item", F.explode("shingles").alias("shingle"))
    postings_hash = F.bit_xor(F.xxhash64("item"))
    tokens = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), postings_hash.alias("token")
    )
    shared_postings = lookup(
        postings, tokens.where(F.col("frequency") > 1), ["shingle"], "inner"
    )
    weighted_tokens = shared_postings.groupBy("item", "frequency", "token").agg(
        F.count("*").alias("weight")
    )
    suffix_window = Window.partitionBy("item").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    ordered_sets = (
        weighted_tokens.join(sets.select("item", "size", "copies"), "item")
        .withColumn(
            "is_key", _meets_min_overlap(F.sum("weight").over(suffix_window), least)
        )
        .groupBy("item", "size", "copies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("frequency", "token", "weight"))
            ).alias("path"),
            F.count_if("is_key").cast("int").alias("n_keys"),
        )
    )
    path_tokens = F.col("path.token")
    common_token = F.array_min(
        F.slice(path_tokens, F.col("n_keys"), F.size(path_tokens))
    )
    return ordered_sets.where(F.col("n_keys") > 0).select(
        "item",
        "size",
        "copies",
        path_tokens.alias("tokens"),
        F.col("path.frequency").alias("frequencies"),
        F.col("path.weight").cast("array<int>").alias("weights"),
        F.slice(path_tokens, 1, F.col("n_keys")).alias("keys"),
        F.struct(common_token.alias("common"), path_tokens[0].alias("rarest")).alias(
            "place"
        ),
        F.size(path_tokens).alias("weight"),
    )


def _find_similar_pairs(
    least: Fraction, tile: Tile
) -> Iterator[tuple[int, np.ndarray]]:
    bounds, tokens = unpack_lists(tile.rows["tokens"])
    _, first_indices, token_ids = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    frequencies, weights = (
        unpack_lists(tile.rows[name])[1][first_indices]
        for name in ("frequencies", "weights")
    )
    order = np.argsort(frequencies, kind="stable")
    sets = OrderedSets(
        bounds,
        np.argsort(order)[token_ids],
        weights[order],
        tile.rows["size"].to_numpy(),
    )
    first_probe = 0 if tile.is_first else tile.n_residents
    for build_row, probe_rows in find_similar_sets(
        build_trie(sets, tile.n_residents), sets, first_probe, least
    ):
        yield build_row, probe_rows[tile.meets_here(build_row, probe_rows)]
