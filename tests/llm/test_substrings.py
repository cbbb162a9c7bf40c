"""Tests for passage deduplication, using brute-force comparison of paragraphs and word windows as the reference."""

import random
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelscope.llm.frames import materialize
from parcelscope.llm.minhash import LSHBanding
from parcelscope.llm.passages import Passages, cut_spans
from parcelscope.llm.substrings import remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm.corpus import (
    components,
    create_documents_df,
    replace_random_words,
    is_similar,
    edge_case_rows,
    random_text,
    shingles,
    words,
)


def build_corpus() -> list[tuple]:
    """Build a corpus with near-duplicate paragraphs, single- and multi-line quotes, exact duplicates, and repeats too short to remove."""
    rng = random.Random(2)
    paragraph = random_text(rng, 140)
    quotes = [random_text(rng, length) for length in (49, 50, 51, 120)]
    texts = [
        f"{random_text(rng, 20)}\n{replace_random_words(rng, paragraph, rng.randrange(6))}\n{random_text(rng, 60)}"
        for _ in range(60)
    ]
    for quote in quotes * 4:
        variant = rng.choice(
            [quote, quote.replace(" ", "\n", 9), quote.encode().upper().decode()]
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 90]))} {variant} {random_text(rng, rng.choice([3, 200]))}"
        )
    texts += [
        f" {random_text(rng, 10)}\n{random_text(rng, 80)}\n{random_text(rng, 10)}\n"
    ] * 3 + [f"{random_text(rng, 60)}\n" * 2]
    texts += [
        f"{random_text(rng, 100)}\nA short line that many share." for _ in range(10)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, quotes[-1]),
        (len(texts) - 1, texts[-1]),
        *edge_case_rows(),
    ]


def brute_force_removed_positions(
    rows: list[tuple], min_words: int = 50
) -> list[set[int]]:
    """Return the word positions that should be removed from each row."""
    ranks = [2**63 if doc_id is None else doc_id for doc_id, _ in rows]
    paragraphs = []
    for row_idx, (_, text) in enumerate(rows):
        lines = (text or "").split("\n")
        for line, end in zip(lines, accumulate(len(words(line)) for line in lines)):
            if len(words(line)) >= min_words:
                paragraphs.append(
                    (row_idx, range(end - len(words(line)), end), shingles(line))
                )
    pairs = combinations(range(len(paragraphs)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(paragraphs[a][2], paragraphs[b][2])]
    removed = [set() for _ in rows]
    for (row_idx, span, _), component in zip(
        paragraphs, components(len(paragraphs), edges)
    ):
        if any(ranks[paragraphs[member][0]] < ranks[row_idx] for member in component):
            removed[row_idx].update(span)

    windows, min_rank_by_window = [], {}
    for row_idx, tokens in enumerate(words(text, lower=True) for _, text in rows):
        for start in range(len(tokens) - min_words + 1):
            windows.append(
                (
                    row_idx,
                    range(start, start + min_words),
                    " ".join(tokens[start : start + min_words]),
                )
            )
    for row_idx, span, window in windows:
        if removed[row_idx].isdisjoint(span):
            min_rank_by_window[window] = min(
                ranks[row_idx], min_rank_by_window.get(window, ranks[row_idx])
            )
    for row_idx, span, window in windows:
        if min_rank_by_window.get(window, ranks[row_idx]) < ranks[row_idx]:
            removed[row_idx].update(span)
    return removed


@pytest.mark.parametrize("block_weight", [3000, 1 << 19])
def test_removes_duplicate_passages_and_leaves_other_texts_unchanged(
    spark, block_weight
):
    rows, expected = build_corpus(), []
    for (doc_id, text), removed in zip(rows, brute_force_removed_positions(rows)):
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                len(removed),
                sorted(removed),
                remaining_words if removed else text,
                "clash",
            )
        )
    actual = [
        (
            row.doc_id,
            row.removed_words,
            [pos for span in row.removed_spans for pos in range(*span)],
            words(row.text) if row.removed_words else row.text,
            row["_spans"],
        )
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), block_weight=block_weight
        ).collect()
    ]
    assert {0, 50, 51, 120, 140} <= {row[1] for row in expected}
    assert_rows(actual, expected)


def test_empty_input_returns_no_rows_and_filter_does_not_reevaluate_udf(spark, capsys):
    cleaned_df = remove_repeated_passages(
        materialize(create_documents_df(spark, []))
    ).where("removed_words > 0")
    cleaned_df.explain()
    assert (
        capsys.readouterr().out.count("ArrowEvalPython") == 1
        and cleaned_df.collect() == []
    )


@pytest.mark.parametrize("n_words", [0, 1, 16, 49])
def test_batch_of_short_texts_has_no_passages(n_words):
    passages = Passages(50, 5, LSHBanding(2, 2))
    texts = pa.array(["word " * n_words] * 2)
    null_and_empty = pa.array([None, []], pa.list_(pa.int64()))
    assert passages.keys(texts).to_pylist() == [{"bands": [], "anchors": []}] * 2
    assert passages.colliding_paragraphs(texts, null_and_empty).to_pylist() == [[], []]
    assert passages.anchored_windows(
        texts, null_and_empty, null_and_empty, null_and_empty
    ).to_pylist() == [[], []]


def test_lsh_collision_rate_matches_expected_recall():
    banding = LSHBanding.tuned(0.8, recall=0.999)
    n_pairs = 4000
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, (n_pairs, 100))
    for size, similarity in ((90, 0.8), (70, 0.4)):
        offsets, expected_recall = np.arange(n_pairs + 1) * size, banding.recall_at(
            similarity
        )
        left_keys, right_keys = (
            banding.keys(offsets, subset.ravel())
            for subset in (hashes[:, :size], hashes[:, -size:])
        )
        std_error = (expected_recall * (1 - expected_recall) / n_pairs) ** 0.5
        assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
            expected_recall, abs=4 * std_error
        )
    assert banding.recall_at(0.8) >= 0.999
    with pytest.raises(ValueError):
        LSHBanding.tuned(0.01, recall=0.999)


def test_cut_spans_preserves_line_breaks_and_trims_outer_whitespace():
    texts = pa.array([" é b\nc d e ", "a b  c\n\nd e", "a b", ""])
    result = cut_spans(
        texts,
        pa.array([[0, 4], [1, 2], [0], None]),
        pa.array([[1, 5], [3, 3], [2], None]),
    )
    assert result.field("text").to_pylist() == ["b\nc d", "a\n\nd e", "", ""]
    assert result.field("removed_words").to_pylist() == [2, 2, 2, 0]
