"""Per-text operations for substring deduplication: extracting paragraphs and sliding windows, and removing spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.batches import (
    lengths_to_offsets,
    lists,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
    unpack_lists,
)
from parcelscope.llm.minhash import LSHBanding
from parcelscope.llm.words import WordBatch, deduplicate_runs, filter_runs, digest_runs

KEYS_SCHEMA = "bands array<long>, anchors array<long>"
PARAGRAPHS_SCHEMA = "array<struct<start: int, end: int, item: binary, keys: array<long>, shingles: array<long>>>"
WINDOWS_SCHEMA = "array<struct<window: long, start: int, intact: boolean>>"
CLEANED_TEXT_SCHEMA = (
    "text string, removed_words long, removed_spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class Passages:
    """Extracts paragraphs and windows for comparison. Text is ASCII-lowercased and spans are measured in words.

    A paragraph is a line of at least ``min_words`` words, keyed by its MinHash bands. A window is any ``min_words``
    consecutive words, keyed by its anchor: a single MinHash value, which adjacent windows usually share.
    """

    min_words: int
    shingle_words: int
    banding: LSHBanding

    def keys(self, texts: pa.Array) -> pa.Array:
        """Return each text's paragraph band keys and distinct window anchors."""
        words = WordBatch(pc.ascii_lower(texts))
        paragraph_starts, lengths = self._paragraphs(words)
        bands = self.banding.keys(
            *words.shingles(paragraph_starts, lengths, self.shingle_words)
        )
        offsets, window_starts, anchors = self._windows(words)
        is_run_start = (np.diff(anchors, prepend=0) != 0) | (
            np.diff(window_starts, prepend=-2) > 1
        )
        return to_struct_array(
            bands=lists(
                np.searchsorted(paragraph_starts, words.bounds) * self.banding.bands,
                bands.ravel(),
            ),
            anchors=lists(
                *deduplicate_runs(*filter_runs(offsets, anchors, is_run_start))
            ),
        )

    def colliding_paragraphs(self, texts: pa.Array, shared_keys: pa.Array) -> pa.Array:
        """Return the span, shingle-set digest, shared keys and shingle set of each paragraph with a shared band key."""
        words = WordBatch(pc.ascii_lower(texts))
        paragraph_starts, lengths = self._paragraphs(words)
        bands = self.banding.keys(
            *words.shingles(paragraph_starts, lengths, self.shingle_words)
        )
        is_shared = _shared_key_mask(bands.ravel(), shared_keys).reshape(bands.shape)
        n_shared = is_shared.sum(axis=1)
        paragraph_starts = paragraph_starts[n_shared > 0]
        lengths = lengths[n_shared > 0]
        shingle_sets = deduplicate_runs(
            *words.shingles(paragraph_starts, lengths, self.shingle_words)
        )
        offsets = np.searchsorted(paragraph_starts, words.bounds)
        starts = _to_relative_positions(words, offsets, paragraph_starts)
        keys = lists(lengths_to_offsets(n_shared[n_shared > 0]), bands[is_shared])
        ends = starts + lengths.astype(np.int32)
        return lists(
            offsets,
            to_struct_array(
                start=starts,
                end=ends,
                item=digest_runs(*shingle_sets),
                keys=keys,
                shingles=lists(*shingle_sets),
            ),
        )

    def anchored_windows(
        self, texts: pa.Array, shared_keys: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        """Return the windows that have a shared anchor and are not fully covered by the given spans.

        A window is ``intact`` if it overlaps none of the spans.
        """
        words = WordBatch(pc.ascii_lower(texts))
        offsets, window_starts, anchors = self._windows(words)
        removed_before = lengths_to_offsets(_span_mask(words, starts, ends))
        has_words_left = (
            removed_before[window_starts + self.min_words]
            - removed_before[window_starts]
            < self.min_words
        )
        offsets, window_starts = filter_runs(
            offsets,
            window_starts,
            has_words_left & _shared_key_mask(anchors, shared_keys),
        )
        windows = to_struct_array(
            window=words.sequence_hashes(window_starts, self.min_words),
            start=_to_relative_positions(words, offsets, window_starts),
            intact=removed_before[window_starts + self.min_words]
            == removed_before[window_starts],
        )
        return lists(offsets, windows)

    def _paragraphs(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_offsets = np.sort(np.concatenate([words.bounds, line_breaks]))
        is_paragraph = np.diff(line_offsets) >= self.min_words
        return line_offsets[:-1][is_paragraph], np.diff(line_offsets)[is_paragraph]

    def _windows(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-text window offsets, and each window's start index and anchor (its minimum n-gram hash)."""
        counts = np.maximum(np.diff(words.bounds) - self.min_words + 1, 0)
        window_starts = concat_ranges(words.bounds[:-1], counts)
        ngram_size = max(1, self.min_words // 3)
        min_hashes = words.sequence_hashes(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        n_covered = 1
        ngrams_per_window = self.min_words - ngram_size + 1
        while n_covered < ngrams_per_window:
            shift = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            n_covered = n_covered + shift
        return lengths_to_offsets(counts), window_starts, min_hashes[window_starts]


def cut_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word spans from each text, returning the cleaned text, the removed word count and the merged spans.

    Whitespace is kept from whichever side of a removed span has more line breaks. If the span is at the start or
    end of the text, neither side is kept.
    """
    words = WordBatch(texts)
    is_removed = _span_mask(words, starts, ends)
    cleaned_texts = texts.to_pylist()
    spans = []
    for text_idx, text in enumerate(cleaned_texts):
        start, stop = words.bounds[text_idx : text_idx + 2]
        span_boundaries = np.flatnonzero(
            np.diff(is_removed[start:stop], prepend=False, append=False)
        )
        spans.append(span_boundaries.reshape(-1, 2).astype(np.int32))
        if len(span_boundaries):
            data = text.encode()
            byte_offset = words.starts[start] - (len(data) - len(data.lstrip()))
            word_starts = words.starts[start:stop] - byte_offset
            word_ends = words.ends[start:stop] - byte_offset
            cleaned_texts[text_idx] = _remove_spans(
                data, word_starts, word_ends, spans[-1]
            )
    merged = np.concatenate([np.empty((0, 2), np.int32), *spans])
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        removed_words=np.diff(lengths_to_offsets(is_removed)[words.bounds]),
        removed_spans=lists(
            lengths_to_offsets(list(map(len, spans))),
            to_struct_array(start=merged[:, 0], end=merged[:, 1]),
        ),
    )


def _remove_spans(
    data: bytes, word_starts: np.ndarray, word_ends: np.ndarray, spans: np.ndarray
) -> str:
    chunks, chunk_start = [], 0
    for start, end in spans.tolist():
        chunk_end = word_ends[start - 1] if start else 0
        chunks.append(data[chunk_start:chunk_end])
        chunk_start = word_starts[end] if end < len(word_starts) else len(data)
        if start and end < len(word_starts):
            separators = (
                data[chunk_end : word_starts[start]],
                data[word_ends[end - 1] : chunk_start],
            )
            chunks.append(max(separators, key=lambda separator: separator.count(b"\n")))
    return b"".join([*chunks, data[chunk_start:]]).decode()


def _span_mask(words: WordBatch, starts: pa.Array, ends: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by any of their text's spans."""
    (offsets, starts), (_, ends) = unpack_lists(starts), unpack_lists(ends)
    text_starts = words.bounds[offsets_to_parent_indices(offsets)]
    n_positions = len(words.starts) + 1
    deltas = np.bincount(text_starts + starts, minlength=n_positions) - np.bincount(
        text_starts + ends, minlength=n_positions
    )
    return np.cumsum(deltas[:-1]) > 0


def _shared_key_mask(keys: np.ndarray, shared_keys: pa.Array) -> np.ndarray:
    return pc.is_in(keys, pc.list_flatten(shared_keys)).to_numpy(zero_copy_only=False)


def _to_relative_positions(
    words: WordBatch, offsets: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    return (word_indices - words.bounds[offsets_to_parent_indices(offsets)]).astype(
        np.int32
    )
