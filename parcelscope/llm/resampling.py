"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative bag-of-n-grams models are fitted, one on target text and one on the raw corpus. A document's
importance weight is the ratio of its likelihoods under them. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    count_buckets,
    offsets_to_parent_indices,
    make_text_udf,
)
from parcelscope.llm.frames import materialize
from parcelscope.llm.words import GOLDEN, WordBatch, mix64
from parcelscope.operators.ordering import running_totals

# Tokens are runs of letters, digits and non-ASCII characters, or runs of other non-whitespace characters.
WORD_PUNCT_BYTE_CLASSES = np.array(
    [
        (
            0
            if bytes([byte]).isspace()
            else 1 if bytes([byte]).isalnum() or byte > 127 else 2
        )
        for byte in range(256)
    ],
    np.uint8,
)


def fit_importance_weights(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 16, smoothing: float = 10.0
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket of hashed unigrams and bigrams.

    All texts in both DataFrames are counted. The target model has a prior of ``smoothing`` n-grams per bucket and the
    raw model has a proportional prior, so rare buckets stay near zero. If either DataFrame has no words, all log
    ratios are zero.
    """
    target_counts, raw_counts = (
        count_buckets(
            docs.select("text"),
            lambda texts: _ngram_buckets(texts, n_buckets)[1],
            n_buckets,
        )
        for docs in (target, raw)
    )
    expected_counts = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the log importance weight of the whole text. It is null for a text without tokens."""

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        text_indices, buckets = _ngram_buckets(texts, len(log_ratios))
        log_weights = np.bincount(text_indices, log_ratios[buckets], len(texts))
        return pa.array(
            log_weights,
            pa.float64(),
            mask=np.bincount(text_indices, minlength=len(texts)) == 0,
        )

    return docs.withColumn(
        "log_weight", make_text_udf(compute_log_weights, "double")("text")
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, a 1-based ``draw_rank`` and ``kept`` (in the top ``k``) for each input row.

    The Gumbel noise is derived from a hash of the seed, id and text, so it is deterministic across reruns and task
    retries. Duplicate rows get consecutive ranks. Texts without tokens rank last and are never kept, even if there
    are fewer than ``k`` other rows.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    scored = with_log_weights(docs, log_ratios).select(
        "doc_id",
        "log_weight",
        (F.col("log_weight") - F.log(-F.log(uniform))).alias("draw"),
        F.monotonically_increasing_id().alias("copy"),
        F.lit(1).alias("rows"),
    )
    ranked = running_totals(
        materialize(scored), [], [F.desc_nulls_last("draw"), "doc_id", "copy"], ["rows"]
    )
    rank = F.col("rows_before") + 1
    return ranked.select(
        "doc_id",
        "log_weight",
        rank.alias("draw_rank"),
        ((rank <= k) & F.col("draw").isNotNull()).alias("kept"),
    )


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = WordBatch(texts, WORD_PUNCT_BYTE_CLASSES)
    text_indices = offsets_to_parent_indices(tokens.bounds)
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    hashes = np.concatenate(
        [
            tokens.hashes,
            mix64(
                tokens.hashes[bigram_starts] * GOLDEN + tokens.hashes[bigram_starts + 1]
            ),
        ]
    )
    return np.concatenate([text_indices, text_indices[bigram_starts]]), (
        (hashes >> 32) * n_buckets >> 32
    ).view(np.int64)
