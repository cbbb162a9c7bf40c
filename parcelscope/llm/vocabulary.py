"""Read a byte-level BPE tokenizer from a ``tokenizer.json`` file into arrays."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from parcelscope.llm.batches import lengths_to_offsets

NO_MERGE = np.iinfo(np.int32).max

# Default split pattern of the byte-level pre-tokenizer, used when the file does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
]
UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """A tokenizer's symbols, merges and token bytes. Its truncation and padding settings are ignored.

    Raises ``ValueError`` if the file uses a feature that would be encoded incorrectly.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        _require_supported(
            model["type"] == "BPE"
            and not any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)),
            "model",
        )
        _require_supported(decoder in (None, "ByteLevel"), "decoder")
        ids = model["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        _require_supported(sorted(ids.values()) == list(range(len(ids))), "numbering")

        self.splitter = WordSplitter(spec)
        self.separator = b"" if decoder else b" "
        self.spellings = pa.array(
            map(_token_to_bytes if decoder else str.encode, sorted(ids, key=ids.get)),
            pa.binary(),
        )
        self._inner_ids, self._final_ids = (
            np.array([ids[char + suffix] for char in BYTE_TO_UNICODE], np.int32)
            for suffix in ("", model["end_of_word_suffix"] or "")
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_table = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        left_ids, right_ids, self.merged_ids = merge_table.T.copy()
        creation_ranks = np.full(len(ids), -1)
        np.maximum.at(creation_ranks, self.merged_ids, np.arange(len(merges)))
        _require_supported(
            (
                np.maximum(creation_ranks[left_ids], creation_ranks[right_ids])
                < np.arange(len(merges))
            ).all(),
            "order of merges",
        )

        # Append a sentinel key larger than all others so that binary search always returns a valid index.
        keys = self._pair_keys(left_ids, right_ids)
        self._sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._sorted_ranks = np.append(np.argsort(keys), NO_MERGE).astype(np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def first_symbols(self, words: list[bytes | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and the symbols before any merge: one per byte, or the id of an added token."""
        added_tokens = {
            i: word for i, word in enumerate(words) if isinstance(word, int)
        }
        word_bytes = (
            [b" " if isinstance(word, int) else word for word in words]
            if added_tokens
            else words
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, word_bytes), np.int64, len(word_bytes))
        )
        data = np.frombuffer(b"".join(word_bytes), np.uint8)
        last_indices = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_indices] = self._final_ids[data[last_indices]]
        symbols[last_indices[list(added_tokens)]] = list(added_tokens.values())
        return offsets, symbols

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it has none."""
        keys = self._pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[indices] == keys, self._sorted_ranks[indices], NO_MERGE
        )

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * len(self.spellings) + right_ids


class WordSplitter:
    """Extracts added tokens, normalises the text between them, and pre-tokenizes it into words for BPE merging."""

    def __init__(self, spec: dict):
        tokens = spec["added_tokens"]
        is_supported = all(
            len(t["content"].split()) == 1
            and not any(map(t.get, UNSUPPORTED_TOKEN_OPTIONS))
            for t in tokens
        )
        _require_supported(is_supported, "added token")
        self._added = {token["content"]: token["id"] for token in tokens}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._word_pattern = regex.compile(
            _word_pattern(_get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_pipeline_steps(spec["normalizer"], "normalizers")
        ]
        self._rules = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def words(self, text: str) -> list[bytes | int]:
        """Split text into words (as UTF-8 bytes) and added tokens (as ids)."""
        if text in self._added:
            return [self._added[text]]
        if self._added_pattern.search(text):
            return [
                word
                for part in self._added_pattern.split(text)
                for word in self.words(part)
            ]
        if not text.isascii() and "Cn" in map(unicodedata.ucd_3_2_0.category, text):
            return self._words_with_recent_characters(text)
        for normalise in self._normalisers:
            text = normalise(text)
        return [word.encode() for word in self._word_pattern.findall(text)]

    def _words_with_recent_characters(self, text: str) -> list[bytes]:
        """Fall back to the ``tokenizers`` library, since Unicode versions disagree about newer characters."""
        tokenizer = self._library_rules
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            _token_to_bytes(word)
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _library_rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules)


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.search(
            r"\s", "".join(regex.findall(pattern, "a b\n1 2\n. !\n"))
        ):
            return pattern
    raise ValueError("The tokenizer's pre-tokenizer is not supported")


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizer lowercases each character independently, so a capital sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"[^\S\x1c-\x1f]+").sub, " ")
    raise ValueError(f"The tokenizer's normaliser {step['type']} is not supported")


def _token_to_bytes(letters: str) -> bytes:
    """Decode a byte-level token to bytes. Added tokens with characters outside that alphabet are encoded as UTF-8."""
    is_byte_level = all(ord(char) in UNICODE_TO_BYTE for char in letters)
    return (
        letters.translate(UNICODE_TO_BYTE).encode("latin-1")
        if is_byte_level
        else letters.encode()
    )


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"The tokenizer's {feature} is not supported")
