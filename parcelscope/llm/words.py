"""Vectorized word tokenization and n-gram hashing over the UTF-8 buffer of a batch of texts."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from parcelscope.llm.batches import lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A word is a run of bytes with the same nonzero class. By default, only ASCII whitespace separates words.
NON_WHITESPACE_BYTE_MASK = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], np.uint8
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of all texts and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)


def deduplicate_runs(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the new offsets and values."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return filter_runs(offsets, values, is_first[:-1])


def filter_runs(
    offsets: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each run by a boolean mask, returning the new offsets and values."""
    indices = np.flatnonzero(mask)
    return np.searchsorted(indices, offsets), values[indices]


def digest_runs(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each run of values."""
    return pa.array(
        [xxhash.xxh3_128_digest(values[a:b]) for a, b in pairwise(offsets.tolist())],
        pa.binary(),
    )


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``starts`` and ``ends`` hold each word's byte offsets into ``data``. ``bounds`` holds each text's word offsets.
    """

    def __init__(
        self, texts: pa.Array, byte_classes: np.ndarray = NON_WHITESPACE_BYTE_MASK
    ):
        self.data, text_offsets = get_text_buffer(texts)
        classes = byte_classes[self.data]
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(classes[boundaries[:-1]])
        self.starts = boundaries[word_indices]
        self.ends = boundaries[word_indices + 1]
        self.bounds = np.searchsorted(self.starts, text_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN
        active = np.arange(len(lengths))
        for offset in range(0, LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ (
                    blocks[self.starts[active] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
        for word_index in active:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.starts)
        powers, inverses = (
            np.cumprod(np.full(count, base, np.uint64))
            for base in (GOLDEN, pow(GOLDEN, -1, 1 << 64))
        )
        return np.pad(np.cumsum(self.hashes * powers), (1, 0)), inverses

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a signed 64-bit rolling hash of each word span, in constant time per span."""
        prefix_sums, inverses = self._rolling
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64)

    def shingles(
        self, starts: np.ndarray, lengths: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of each span's ``n``-word shingles. A shorter, non-empty span is one shingle."""
        counts = np.maximum(lengths - n + 1, lengths > 0)
        widths = np.repeat(np.minimum(lengths, n), counts)
        return lengths_to_offsets(counts), self.sequence_hashes(
            concat_ranges(starts, counts), widths
        )
