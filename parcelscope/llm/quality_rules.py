"""Quality filters in native Spark SQL: count-based heuristics and a likelihood ratio over hashed n-grams.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from trusted text and
one from the raw corpus. A document passes if its n-grams are, on average, about as likely under the trusted model
as under the raw model. Fitting shuffles only bucket counts, and applying the rules requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.frames import let
from parcelscope.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Log ratios are stored as fixed-point integers (millionths) so that scores do not depend on summation order.
LOG_RATIO_SCALE = 1_000_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_COLUMNS = (*COUNT_COLUMNS, "log_ratio")


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted to raw probability, scaled by ``LOG_RATIO_SCALE``."""

    log_ratios: tuple[int, ...]

    def mean_over(self, ngrams: Column) -> Column:
        """Return the mean log ratio of an array of n-gram hashes, or null if it is empty."""
        lookup_table = F.split(F.lit(" ".join(map(str, self.log_ratios))), " ").cast(
            "array<long>"
        )
        n_buckets = len(self.log_ratios)
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("long"),
            lambda acc, ngram: acc + lookup_table[F.pmod(ngram, n_buckets)],
        )
        return F.try_divide(total / LOG_RATIO_SCALE, F.size(ngrams))


def fit_likelihood_ratio(
    trusted: DataFrame,
    raw: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> LikelihoodRatio:
    """Fit per-bucket log ratios from the n-gram counts of all texts in both DataFrames.

    Both multinomials are smoothed towards uniform in the same proportion, equivalent to ``smoothing`` extra trusted
    n-grams per bucket. Rare buckets therefore have little effect, and without trusted text all log ratios are zero.
    """

    def extract_buckets(docs: DataFrame, is_trusted: bool) -> DataFrame:
        ngrams = let(
            _hash_words(_split_words()),
            lambda unigrams: F.concat(unigrams, _combine_ngram_hashes(unigrams, 1)),
        )
        # Project the array before exploding it to keep the per-n-gram work in whole-stage codegen.
        exploded = (
            docs.select(ngrams.alias("ngrams"))
            .select(F.explode_outer("ngrams").alias("ngram"))
            .dropna()
        )
        return exploded.select(
            F.pmod("ngram", n_buckets).alias("bucket"),
            F.lit(is_trusted).alias("trusted"),
        )

    all_buckets = extract_buckets(trusted, True).union(extract_buckets(raw, False))
    counts = (
        all_buckets.groupBy("bucket")
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
        .collect()
    )
    trusted_per_raw = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    log_ratios = [0] * n_buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (raw_count * trusted_per_raw + smoothing)
        log_ratios[bucket] = round(math.log(ratio) * LOG_RATIO_SCALE)
    return LikelihoodRatio(tuple(log_ratios))


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    Words are split on ASCII whitespace, and a null text has no words. The added columns are:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in eight-word windows that occur more than once.
    - ``log_ratio``: mean log ratio per n-gram, or null if there are no words.
    - ``base_failed``: true if there are too few words or too many repeated words.
    - ``kept``: true if the base rules pass and the log ratio is at least ``min_log_ratio``.
    """

    def build_metrics_struct(
        words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        nonblank_lines = F.filter(
            F.split(_text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(_text_or_empty(), F.lit(SYMBOL_PATTERN)),
            let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words, bigrams),
        )
        values = (
            *(count.cast("long") for count in counts),
            let(F.concat(unigrams, bigrams), model.mean_over),
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(MEASURE_COLUMNS, values))
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            _hash_words(words),
            lambda unigrams: let(
                _combine_ngram_hashes(unigrams, 1),
                partial(build_metrics_struct, words, unigrams),
            ),
        )

    scored = docs.drop(*MEASURE_COLUMNS, "base_failed", "kept").select(
        "*", F.inline(F.array(let(_split_words(), compute_metrics)))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passes_log_ratio = F.coalesce(F.col("log_ratio") >= min_log_ratio, F.lit(False))
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & passes_log_ratio}
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _split_words() -> Column:
    """Split the text on ASCII whitespace. Splitting on one literal character is twice as fast as regex matching."""
    normalised = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        "\t\n\x0b\x0c\r",
        _text_or_empty(),
    )
    return F.array_remove(F.split(normalised, " "), "")


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _combine_ngram_hashes(hashes: Column, n: int) -> Column:
    """Combine an ordered array of n-gram hashes into the hashes of all 2n-grams."""
    shifted = F.slice(hashes, n + 1, F.size(hashes))
    return F.transform(shifted, lambda right_hash, i: F.xxhash64(hashes[i], right_hash))


def _count_repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Hashes are only a prefilter that rules out most texts, and most windows in the rest. Candidates are verified by
    comparing their words.
    """

    def count_from_hashes(window_hashes: Column) -> Column:
        packed = F.transform(
            window_hashes,
            lambda window_hash, start: F.shiftleft(window_hash, 32) + start,
        )
        candidates = _find_duplicates_by_key(
            packed, lambda window: F.shiftright(window, 32)
        )
        duplicates = _find_duplicates_by_key(
            F.transform(candidates, unpack_window), lambda window: window["words"]
        )
        n_covered = let(F.sort_array(duplicates["start"]), _count_covered_words)
        return F.when(
            F.size(F.array_distinct(window_hashes)) == F.size(window_hashes), 0
        ).otherwise(n_covered)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    return let(
        let(
            _combine_ngram_hashes(bigrams, 2),
            lambda fourgrams: _combine_ngram_hashes(fourgrams, 4),
        ),
        count_from_hashes,
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. ``key`` must be the values' leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the window starts in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
