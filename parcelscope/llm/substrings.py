"""Deduplicate passages across documents with paragraph-level MinHash LSH, keeping the earliest document's copy.

Paragraphs whose bands collide are verified by exact Jaccard similarity, and the matching pairs are clustered into
connected components. A component's paragraphs are kept only in its earliest document.

Paragraph similarity misses quotations inside a longer paragraph or spanning several short ones. To catch these,
every sliding window of the minimum paragraph length is banded too, and collisions are verified by exact match.

Only keys are shuffled for the whole corpus. Shingle sets and windows are built only for documents with a collision.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import make_text_udf
from parcelscope.llm.frames import (
    Workspace,
    document_key,
    select_with_document_key,
    materialize,
    unique_column_name,
    lookup_join,
)
from parcelscope.llm.minhash import LSHBanding, verified_collisions
from parcelscope.llm.passages import (
    CLEANED_TEXT_SCHEMA,
    KEYS_SCHEMA,
    PARAGRAPHS_SCHEMA,
    WINDOWS_SCHEMA,
    Passages,
    cut_spans,
)
from parcelscope.llm.tiles import BLOCK_WEIGHT, TiledJoin
from parcelscope.operators.joins import lookup

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_key")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return every row with cleaned ``text``, ``removed_words`` and ``removed_spans`` (0-based original word offsets).

    A line of at least ``min_words`` words is removed if similar lines connect it to a document with a smaller id; a
    pair exactly at the threshold is found with probability ``recall``. Any ``min_words`` consecutive words are removed
    if a document with a smaller id contains them outside its removed lines. ASCII case and whitespace are ignored.

    Null ids sort last, and rows with the same id never remove each other's text, so duplicate rows are treated alike.
    Null and short texts are unchanged. A text with all its words removed becomes empty.
    """
    if min_words < 2 or shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Passages need two words, shingles one, and the threshold must be above 0 and at most 1"
        )
    passages = Passages(min_words, shingle_words, LSHBanding.tuned(threshold, recall))
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with Workspace(docs.sparkSession) as workspace:
        candidate_docs = workspace.table(
            _find_candidate_docs(docs.select("doc_id", "text"), passages, workspace)
        )
        paragraph_spans = workspace.table(
            _find_duplicate_paragraphs(
                candidate_docs, passages, min_similarity, workspace, block_weight
            )
        )
        spans_by_doc = paragraph_spans.union(
            _find_duplicate_windows(candidate_docs, paragraph_spans, passages)
        ).groupBy(*DOCUMENT_KEY_COLUMNS)
        nested_spans = spans_by_doc.agg(
            F.collect_list(F.struct("starts", "ends")).alias("kinds")
        )
        offset_cols = (
            F.flatten(f"kinds.{name}").alias(name) for name in ("starts", "ends")
        )
        spans = materialize(nested_spans.select(*DOCUMENT_KEY_COLUMNS, *offset_cols))
    return _remove_spans(docs, spans)


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    spans_name = unique_column_name(docs, "_spans")
    result_name = unique_column_name(docs, "_cut")
    spans_col = F.col(spans_name)
    result_col = F.col(result_name)
    affected_text = F.when(spans_col.isNotNull(), F.col("text"))
    removal_expr = make_text_udf(cut_spans, CLEANED_TEXT_SCHEMA)(
        affected_text, spans_col["starts"], spans_col["ends"]
    )
    output_cols = {
        "text": F.when(spans_col.isNotNull(), result_col["text"]).otherwise(
            F.col("text")
        ),
        "removed_words": result_col["removed_words"],
        "removed_spans": result_col["removed_spans"],
    }
    # The explode blocks predicate pushdown, which could rerun the UDF on every text in a second worker.
    cleaned = lookup_join(docs, spans, document_key(), spans_name).withColumn(
        result_name, F.explode(F.array(removal_expr))
    )
    return cleaned.withColumns(output_cols).drop(spans_name, result_name)


def _doc_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def _explode_passages(docs: DataFrame, passages: Column) -> DataFrame:
    """Return one row per passage. ``inline_outer`` avoids evaluating ``passages`` again in an empty-array check."""
    return (
        select_with_document_key(docs, passages.alias("found"))
        .select(*DOCUMENT_KEY_COLUMNS, F.inline_outer("found"))
        .dropna(subset="start")
    )


def _find_candidate_docs(
    docs: DataFrame, passages: Passages, workspace: Workspace
) -> DataFrame:
    """Return documents with keys that occur more than once in the corpus, listing those keys in ``shared_keys``."""
    passage_keys = make_text_udf(passages.keys, KEYS_SCHEMA)("text")
    with Workspace(docs.sparkSession) as temp_workspace:
        keys = temp_workspace.table(
            select_with_document_key(
                docs,
                F.concat(passage_keys["bands"], passage_keys["anchors"]).alias("keys"),
            )
        )
        postings = keys.select(*DOCUMENT_KEY_COLUMNS, F.explode("keys").alias("key"))
        shared_keys = (
            postings.groupBy("key").count().where(F.col("count") > 1).select("key")
        )
        shared_postings = lookup(postings, shared_keys, ["key"], "inner")
        collisions = workspace.table(
            shared_postings.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.collect_set("key").alias("shared_keys")
            )
        )
    # Don't broadcast the shared keys: their size grows with the amount of duplicate text.
    return lookup(
        select_with_document_key(docs, "text"),
        collisions,
        DOCUMENT_KEY_COLUMNS,
        "inner",
        match_nulls=True,
    ).drop("text_key")


def _find_duplicate_paragraphs(
    candidate_docs: DataFrame,
    passages: Passages,
    min_similarity: Fraction,
    workspace: Workspace,
    block_weight: int,
) -> DataFrame:
    """Return per-document ``starts`` and ``ends`` of paragraphs whose component also occurs in an earlier document."""
    colliding_paragraphs = make_text_udf(
        passages.colliding_paragraphs, PARAGRAPHS_SCHEMA
    )("text", "shared_keys")
    paragraphs = workspace.table(
        _explode_passages(candidate_docs, colliding_paragraphs)
    )
    items = workspace.table(
        paragraphs.select("item", "keys", "shingles")
        .dropDuplicates(["item"])
        .withColumns(
            {
                "copies": F.lit(1),
                "place": F.array_min("shingles"),
                "weight": F.size("shingles"),
            }
        )
    )
    components = TiledJoin(
        items, partial(verified_collisions, min_similarity), workspace, block_weight
    ).components()
    clustered = lookup(paragraphs, components, ["item"]).withColumn(
        "component", F.coalesce("component", "item")
    )
    earliest_docs = clustered.groupBy("component").agg(
        F.min(_doc_sort_key()).alias("first")
    )
    duplicates = lookup(clustered, earliest_docs, ["component"], "inner").where(
        _doc_sort_key() > F.col("first")
    )
    spans = duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans.select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("spans.start").alias("starts"),
        F.col("spans.end").alias("ends"),
    )


def _find_duplicate_windows(
    candidate_docs: DataFrame, removed_spans: DataFrame, passages: Passages
) -> DataFrame:
    """Return per-document ``starts`` and ``ends`` of runs of consecutive windows retained in an earlier document."""
    anchored_windows = make_text_udf(passages.anchored_windows, WINDOWS_SCHEMA)(
        "text", "shared_keys", "gone.starts", "gone.ends"
    )
    windows = _explode_passages(
        lookup_join(candidate_docs, removed_spans, document_key(), "gone"),
        anchored_windows,
    )
    doc_ranges = windows.groupBy("window").agg(
        F.min(F.when(F.col("intact"), _doc_sort_key())).alias("first"),
        F.max(_doc_sort_key()).alias("last"),
    )
    repeated_windows = doc_ranges.where(F.col("first") < F.col("last")).drop("last")
    duplicates = lookup(windows, repeated_windows, ["window"], "inner").where(
        _doc_sort_key() > F.col("first")
    )

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "windows",
            lambda start, i: ~F.get("windows", i + step).eqNullSafe(start + step),
        )

    window_starts = duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("start")).alias("windows")
    )
    ends = F.transform(
        find_run_boundaries(+1), lambda last_start: last_start + passages.min_words
    )
    return window_starts.select(
        *DOCUMENT_KEY_COLUMNS,
        find_run_boundaries(-1).alias("starts"),
        ends.alias("ends"),
    )
