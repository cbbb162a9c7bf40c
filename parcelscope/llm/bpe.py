"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

Texts are split into chunks at whitespace, and only chunks missing from the task's cache are encoded. The symbols
of their words are stored in one flat array. Each iteration looks up pairs by binary search in the sorted pair keys
and merges the lowest-ranked pair of each word. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import lists, to_struct_array, make_text_udf, unpack_lists
from parcelscope.llm.vocabulary import NO_MERGE, Vocabulary
from parcelscope.llm.words import NON_WHITESPACE_BYTE_MASK, filter_runs, get_text_buffer

MAX_REMEMBERED_BYTES = 16 << 20

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each full text, adding ``n_tokens`` and ``token_ids``. Null and empty texts have no tokens.

    With ``packed``, the ids are stored as little-endian uint32 in a single binary value, matching the training
    shard format. With ``decode``, the same pass also adds ``decoded``, the text decoded from the ids.
    """
    encoder = Encoder(vocabulary)
    output_types = {
        "n_tokens": "long",
        "token_ids": "binary" if packed else "array<int>",
    }
    output_types |= {"decoded": "string"} if decode else {}

    def tokenize(texts: pa.Array) -> pa.Array:
        bounds, ids = encoder.encode(texts)
        decoded = {"decoded": decode_ids(vocabulary, bounds, ids)} if decode else {}
        return to_struct_array(
            n_tokens=np.diff(bounds),
            token_ids=(_pack_token_ids if packed else lists)(bounds, ids),
            **decoded,
        )

    tokens = make_text_udf(
        tokenize, ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )("text")
    return docs.withColumns({name: tokens[name] for name in output_types})


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into ``decoded``. Null and unknown ids are skipped; empty input gives ''."""

    def detokenize(token_ids: pa.Array) -> pa.Array:
        bounds, ids = unpack_lists(token_ids)
        bounds, ids = filter_runs(
            bounds, ids, (ids >= 0) & (ids < len(vocabulary.spellings))
        )
        return decode_ids(vocabulary, bounds, ids.astype(np.int32))

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(detokenize, "string")("token_ids")
    )


def decode_ids(vocabulary: Vocabulary, bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Decode each sequence of ids to text. Invalid UTF-8 bytes become the replacement character."""
    joined = pc.binary_join(
        lists(bounds, vocabulary.spellings.take(ids)), vocabulary.separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def apply_bpe_merges(
    vocabulary: Vocabulary, bounds: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of a batch of non-empty words until no merge applies. Return the new offsets and ids."""
    output_ids = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    is_word_start = np.zeros(len(symbols), bool)
    is_word_start[bounds[:-1]] = True
    symbols, ranks, changed = (
        symbols.copy(),
        np.full(len(symbols), NO_MERGE, np.int32),
        np.ones(len(symbols), bool),
    )

    while len(symbols):
        ranks[changed] = NO_MERGE
        stale_pairs = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_word_start[1:])
        ranks[stale_pairs] = vocabulary.ranks(
            symbols[stale_pairs], symbols[stale_pairs + 1]
        )

        word_starts = np.flatnonzero(is_word_start)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(symbols)),
        )
        is_active = min_ranks != NO_MERGE
        output_ids[positions[~is_active]] = symbols[~is_active]

        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[merge_indices] = vocabulary.merged_ids[ranks[merge_indices]]
        changed[:] = False
        changed[merge_indices], is_active[merge_indices + 1] = True, False
        symbols, ranks, changed, positions, is_word_start = (
            array[is_active]
            for array in (symbols, ranks, changed, positions, is_word_start)
        )
    return filter_runs(bounds, output_ids, output_ids >= 0)


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_indices, prepend=-2) > 1, pair_indices, 0)
    )
    return pair_indices[(pair_indices - run_starts) % 2 == 0]


class Encoder:
    """Encodes batches of texts, and remembers the ids of recent chunks within ``MAX_REMEMBERED_BYTES``."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids of all texts."""
        if self._known.nbytes + self._known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        chunk_bounds, chunks = _split_into_chunks(texts)
        cache_indices = (
            pc.index_in(chunks.dictionary, self._known).fill_null(-1).to_numpy()
        )
        cache_misses = chunks.dictionary.filter(cache_indices < 0)
        cache_indices = np.where(
            cache_indices < 0,
            len(self._known) + np.cumsum(cache_indices < 0) - 1,
            cache_indices,
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(cache_misses)]
        )
        bounds, ids = unpack_lists(
            self._known_ids.take(cache_indices).take(chunks.indices)
        )
        return bounds[chunk_bounds], ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words, chunk_bounds = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            words += self._vocabulary.splitter.words(chunk)
            chunk_bounds.append(len(words))
        bounds, ids = apply_bpe_merges(
            self._vocabulary, *self._vocabulary.first_symbols(words)
        )
        return lists(bounds[chunk_bounds], ids)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts at the start of whitespace runs. No supported tokenizer has words that cross this boundary."""
    data, text_bounds = get_text_buffer(texts)
    is_non_whitespace = NON_WHITESPACE_BYTE_MASK[data]
    space_starts = np.flatnonzero(is_non_whitespace[:-1] > is_non_whitespace[1:]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts] = (data[space_starts - 1] < 0x80) | ~np.isin(
        data[space_starts - 2], UNICODE_SPACE_BYTES
    )
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return np.searchsorted(offsets, text_bounds), chunks.dictionary_encode()


def _pack_token_ids(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
