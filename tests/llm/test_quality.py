"""Tests for quality rules and importance resampling, using reference counts and held-out labels. Low-quality text is synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import queries
from parcelscope.llm.quality_rules import (
    LikelihoodRatio,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from parcelscope.llm.resampling import (
    fit_importance_weights,
    resample,
    with_log_weights,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    uses_python_workers,
    words,
)

TRUSTED_DOCS = [(1, "the cat sat on the mat"), (2, "the dog sat")]
RAW_DOCS = [*TRUSTED_DOCS, (3, "buy buy buy now the"), (4, None)]
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def expected_log_ratios(text: str | None) -> list[float]:
    def extract_ngrams(*texts: str | None) -> list:
        return [
            ngram
            for doc_text in texts
            for ngram in (*words(doc_text), *pairwise(words(doc_text)))
        ]

    trusted, raw = (
        Counter(extract_ngrams(*dict(rows).values()))
        for rows in (TRUSTED_DOCS, RAW_DOCS)
    )
    return [
        math.log(
            (trusted[ngram] + 1) / (raw[ngram] * trusted.total() / raw.total() + 1)
        )
        for ngram in extract_ngrams(text)
    ]


@pytest.fixture(scope="module")
def held_out(spark, large_dir, tmp_path_factory):
    """Return a data directory with a third of the labels held out, along with the held-out labels."""
    data_dir = tmp_path_factory.mktemp("fewer_labels")
    labels_df = queries.read_table(spark, large_dir, "labels")
    queries.read_table(spark, large_dir, "documents").repartition(8).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df.where("doc_id % 3 > 0").write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir), labels_df.where("doc_id % 3 = 0")


def keep_rates_by_quality(result_df, labels_df) -> dict[int, float]:
    return dict(
        result_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )


def test_rule_counts_match_reference_without_python_workers(spark, capsys):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "é#\r\n",
        "<😀>\t",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(150)))) for i in range(300)
    ] + edge_case_rows()
    result_df = apply_quality_rules(
        create_documents_df(spark, rows), LikelihoodRatio((0,))
    )
    assert_rows(
        result_df.select(*COUNT_COLUMNS),
        [compute_expected_counts(*row) for row in rows],
    )
    assert result_df.where("kept = base_failed OR kept IS NULL").isEmpty()
    assert not uses_python_workers(result_df, capsys)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    model = fit_likelihood_ratio(
        create_documents_df(spark, TRUSTED_DOCS),
        create_documents_df(spark, RAW_DOCS),
        smoothing=1,
    )
    result_df = apply_quality_rules(
        create_documents_df(spark, RAW_DOCS), model, min_log_ratio=0, min_words=1
    )
    expected = [
        (doc_id, np.mean(expected_log_ratios(text)) if text else None, doc_id < 3)
        for doc_id, text in RAW_DOCS
    ]
    assert_rows(
        result_df.select("doc_id", "log_ratio", "kept"), expected, tolerance=1e-6
    )


def test_log_weight_is_sum_over_unigrams_and_bigrams(spark):
    log_ratios = fit_importance_weights(
        create_documents_df(spark, TRUSTED_DOCS),
        create_documents_df(spark, RAW_DOCS),
        smoothing=1,
    )
    expected = [
        (doc_id, sum(expected_log_ratios(text)) if text else None)
        for doc_id, text in RAW_DOCS
    ]
    assert_rows(
        with_log_weights(create_documents_df(spark, RAW_DOCS), log_ratios).select(
            "doc_id", "log_weight"
        ),
        expected,
    )


def test_models_are_neutral_when_trusted_or_all_input_is_empty(spark):
    empty_df = create_documents_df(spark, [])
    for raw_df in (create_documents_df(spark, RAW_DOCS), empty_df):
        assert (
            not any(fit_likelihood_ratio(empty_df, raw_df).log_ratios)
            and not fit_importance_weights(empty_df, raw_df).any()
        )
    assert apply_quality_rules(empty_df, LikelihoodRatio((0,))).collect() == []
    assert resample(empty_df, np.zeros(1), 5).collect() == []


@pytest.mark.usefixtures("many_slices")
def test_sampling_is_proportional_to_weight_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(i, "three ngrams" if i % 2 else "one") for i in range(20_000)]
    )
    log_ratios = np.array([math.log(2)])

    def sample_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in resample(df, log_ratios, 1000, seed).where("kept").collect()
        }

    baseline_ids = sample_ids(docs_df, 1)
    assert len(baseline_ids) == 1000 and sum(
        doc_id % 2 for doc_id in baseline_ids
    ) == pytest.approx(800, abs=45)
    assert (
        baseline_ids == sample_ids(docs_df.repartition(3), 1)
        and len(baseline_ids & sample_ids(docs_df, 2)) < 150
    )


@pytest.mark.parametrize("k", [0, 3, 100])
def test_resampling_edge_cases_keeps_up_to_k_rows_with_tokens(spark, k):
    rows = edge_case_rows() + [(7, "a very common row")] * 6
    result = resample(create_documents_df(spark, rows), np.array([-1.0]), k).collect()
    assert sorted(row.draw_rank for row in result) == list(range(1, len(rows) + 1))
    assert sum(row.kept for row in result) == min(
        k, sum(bool(words(text)) for _, text in rows)
    )


def test_rules_separate_high_and_low_quality_held_out_documents(spark, held_out):
    data_dir, labels_df = held_out
    keep_rates = keep_rates_by_quality(
        queries.quality_verdicts(spark, data_dir).where("NOT base_failed"), labels_df
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_resampling_prefers_high_quality_held_out_documents(spark, held_out):
    data_dir, labels_df = held_out
    keep_rates = keep_rates_by_quality(
        queries.importance_sample(spark, data_dir), labels_df
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2
