"""Extract term features for text classification: ASCII-lowercased words, prefixes and suffixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelscope.llm.batches import lengths_to_offsets, lists, offsets_to_parent_indices
from parcelscope.llm.linear import SparseRows
from parcelscope.llm.words import (
    LOW_BYTE_MASKS,
    WordBatch,
    deduplicate_runs,
    sliding_uint64_view,
    mix64,
)

ALNUM_BYTE_MASK = np.array(
    [bytes([byte]).isalnum() or byte > 127 for byte in range(256)], np.uint8
)

# Prefix and suffix lengths in bytes. These features let a model learn a stem across all words that share it.
PREFIX_BYTES = range(3, 13)
SUFFIX_BYTES = range(4, 7)
MAX_TERM_COUNT = 3
BACKGROUND_STDDEVS = 3


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the selected terms and their background rates per byte of ordinary text."""

    terms: np.ndarray
    chance_rates: np.ndarray

    def evidence(self, texts: pa.Array) -> SparseRows:
        """Return each text's term counts in excess of the background level, which controls for text length."""
        rows, columns, counts = count_terms(texts, self.terms)
        expected = pc.binary_length(texts).to_numpy()[rows] * self.chance_rates[columns]
        excess = np.clip(
            counts - (expected + BACKGROUND_STDDEVS * np.sqrt(expected)).astype(int),
            0,
            MAX_TERM_COUNT,
        )
        return SparseRows(
            np.repeat(rows, excess),
            np.repeat(columns, excess),
            len(texts),
            len(self.terms),
        )


def count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the ``vocabulary`` terms in each text, returning COO arrays of text indices, term indices and counts."""
    text_indices, terms = _extract_term_hashes(texts)
    term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        text_indices[term_indices >= 0] << 32 | term_indices[term_indices >= 0],
        return_counts=True,
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def distinct_terms(texts: pa.Array) -> pa.Array:
    text_indices, terms = _extract_term_hashes(texts)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return lists(
        *deduplicate_runs(offsets, terms[np.argsort(text_indices, kind="stable")])
    )


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence."""
    words = WordBatch(pc.ascii_lower(texts), ALNUM_BYTE_MASK)
    uint64_view = sliding_uint64_view(words.data)
    starts = words.starts
    lengths = words.ends - words.starts
    text_indices = [offsets_to_parent_indices(words.bounds)]
    terms = [words.hashes]
    for size in PREFIX_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        text_indices.append(text_indices[-1][long_enough])
        terms.append(
            uint64_view[starts] & LOW_BYTE_MASKS[size]
            if size <= 8
            else mix64(uint64_view[starts]) ^ uint64_view[starts + size - 8]
        )
        if size in SUFFIX_BYTES:
            text_indices.append(text_indices[-1])
            terms.append(uint64_view[starts + lengths - size] | ~LOW_BYTE_MASKS[size])
    return np.concatenate(text_indices), np.concatenate(terms).view(np.int64)
