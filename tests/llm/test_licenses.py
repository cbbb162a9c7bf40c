"""Tests for the license scan, using edit distance over all word spans as the reference. Misspelt notices are synthetic."""

import random
import re

import pytest

from parcelscope.llm import queries
from parcelscope.llm.licenses import (
    COMMON_NOTICES,
    Notice,
    NoticeFinder,
    normalize_text,
    scan_licenses,
)
from tests.comparing import assert_rows
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text

BASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("notice", COMMON_NOTICES, ids=lambda notice: notice.phrase)
def test_notice_matches_iff_word_span_is_within_max_edits(notice):
    rng = random.Random(notice.phrase)
    finder = NoticeFinder([notice])
    for _ in range(40):
        mutated = notice.phrase.title()
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(["", "x", "é", "-"])
                + mutated[pos + rng.randint(0, 1) :]
            )
        text = f"{random_text(rng, rng.randrange(2))}\n({mutated}), {random_text(rng, rng.randrange(2))}"
        tokens = tokenize_words(text)
        spans = (
            " ".join(tokens[start:end])
            for end in range(len(tokens) + 1)
            for start in range(end)
        )
        distances = [
            edit_distance(span, notice.phrase)
            for span in spans
            if abs(len(span) - len(notice.phrase)) < 5
        ]
        min_distance = min(distances, default=5)
        matches = finder.scan(text)[1]
        assert [match[5] for match in matches] == (
            [min_distance] if min_distance <= notice.max_edits else []
        )
        for _, _, word_idx, start, end, edits, _ in matches:
            assert (
                edit_distance(normalize_text(text[start:end]), notice.phrase) == edits
                and len(tokenize_words(text[:start])) == word_idx
            )


def test_spans_index_original_text_including_end_of_long_document(spark):
    long_text = "é😀 " * 50_000 + "MIT\n  Licence"
    rows = [(1, long_text), (2, "CC-BY cc_by, submit licensee"), *edge_case_rows()]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    assert_rows(
        scanned_df.select("doc_id", "n_words"),
        [(doc_id, len(tokenize_words(text))) for doc_id, text in rows],
    )
    exact_matches = [(2, "cc-by", 0, 0, 5, 0, 1.0), (2, "cc-by", 2, 6, 11, 0, 1.0)]
    fuzzy_match = (1, "mit", 50_000, 150_000, len(long_text), 1, 10 / 11)
    assert_rows(
        scanned_df.selectExpr("doc_id", "inline(notices)").drop("phrase"),
        [*exact_matches, fuzzy_match],
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_notice_phrase_must_be_normalized_and_long_enough_for_max_edits():
    for phrase, max_edits in (("CC-BY", 0), ("cc by", 3), ("", 0)):
        with pytest.raises(ValueError):
            Notice(phrase, "label", max_edits)


def test_report_counts_exact_matches_in_sample_corpus(spark, medium_dir):
    expected = []
    for doc_id, text in (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        tokens = tokenize_words(text)
        matches = [
            (start, label)
            for phrase, label in BASE_LABELS.items()
            for start in range(len(tokens))
            if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    report = queries.license_report(spark, medium_dir).collect()
    assert_rows([row[:6] for row in report], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert any(row.labels != row.base_labels for row in report)
