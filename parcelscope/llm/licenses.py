"""Detect short license notices in text with fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match contains at least
one seed unchanged. An Aho-Corasick automaton finds all seeds, and bounded edit-distance matching then verifies only
the few characters around each hit. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelscope.llm.batches import lengths_to_offsets, make_text_udf

# A word is a run of ASCII letters, digits and non-ASCII characters. The translation table lowercases A-Z and maps
# non-word bytes to spaces.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

SCAN_SCHEMA = (
    "n_words long, notices array<struct<"
    "label: string, phrase: string, word: long, start: long, end: long, edits: int, similarity: double>>"
)


def normalize_text(text: str) -> str:
    """Return the words of a text, ASCII-lowercased and joined by single spaces."""
    return b" ".join(text.encode().translate(NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A normalized phrase, its license label, and the maximum edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int = 0

    def __post_init__(self):
        if self.phrase != normalize_text(
            self.phrase
        ) or not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be folded, and longer than twice its edits"
            )

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, seed)`` for ``max_edits + 1`` disjoint substrings of roughly equal length."""
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield start, self.phrase[start:end]


# Names and boilerplate phrases of common licenses, allowing about one edit per ten characters.
COMMON_NOTICES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 3),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("cc by", "cc-by"),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("released into the public domain", "public-domain", 3),
    Notice("all rights reserved", "all-rights-reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = COMMON_NOTICES
) -> DataFrame:
    """Scan each full text, adding ``n_words`` and ``notices``, the matches by position. Null texts have no matches.

    A match is a sequence of whole words within ``max_edits`` of a phrase, ignoring ASCII case and punctuation. It
    holds the ``label`` and ``phrase``, the zero-based index of its first ``word``, the ``start`` and ``end`` code
    point offsets in the original text, the edit distance ``edits``, and ``similarity`` (``1 - edits / len(phrase)``).
    """
    finder = NoticeFinder(notices)
    result_type = to_arrow_type(DataType.fromDDL(SCAN_SCHEMA))
    result = make_text_udf(
        lambda texts: pa.array(map(finder.scan, texts.to_pylist()), result_type),
        SCAN_SCHEMA,
    )("text")
    return docs.withColumns(
        {"n_words": result["n_words"], "notices": result["notices"]}
    )


class NoticeFinder:
    """Matches a list of notices using a seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("At least one notice is needed")
        self._notices = tuple(dict.fromkeys(notices))

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the matches, following ``SCAN_SCHEMA``."""
        normalized = normalize_text(text)
        padded = f" {normalized} "
        candidates = {
            (notice_id, end - offset)
            for end, hits in self._automaton.iter(padded)
            for notice_id, offset in hits
        }
        matches = sorted(
            {
                match
                for notice_id, start in candidates
                if (match := self._verify(padded, notice_id, start))
            }
        )
        return normalized.count(" ") + bool(normalized), (
            self._in_original(text, matches) if matches else []
        )

    def _verify(
        self, padded: str, notice_id: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the span, notice id and edit distance of the best whole-word match near ``start``, or None."""
        end = start + len(self._notices[notice_id].phrase)
        for edits, pattern in enumerate(self._patterns[notice_id]):
            for left_space in _find_nearby_spaces(padded, start - 1, edits):
                for right_space in _find_nearby_spaces(padded, end, edits):
                    if pattern.fullmatch(padded[left_space + 1 : right_space]):
                        return left_space + 1, right_space, notice_id, edits
        return None

    def _in_original(
        self, text: str, matches: list[tuple[int, int, int, int]]
    ) -> list[tuple]:
        """Map match spans from the normalized text back to the original text.

        Where matches of one phrase overlap, keep the one with the fewest edits. Exact matches are always kept.
        """
        word_spans = np.array([word.span() for word in WORD_PATTERN.finditer(text)])
        normalized_starts = 1 + lengths_to_offsets(
            word_spans[:, 1] - word_spans[:, 0] + 1
        )
        matched_words, results = set(), []
        for start, end, notice_id, edits in sorted(matches, key=lambda match: match[3]):
            start_word, end_word = np.searchsorted(
                normalized_starts, (start, end)
            ).tolist()
            words = {(notice_id, word) for word in range(start_word, end_word)}
            if edits == 0 or matched_words.isdisjoint(words):
                matched_words |= words
                label = self._notices[notice_id].label
                phrase = self._notices[notice_id].phrase
                span = word_spans[start_word, 0], word_spans[end_word - 1, 1]
                results.append(
                    (label, phrase, start_word, *span, edits, 1 - edits / len(phrase))
                )
        return sorted(results, key=lambda match: (match[2], match[1], match[0]))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to pairs of notice id and offset of the seed's last character in the phrase."""
        seed_index = defaultdict(list)
        for notice_id, notice in enumerate(self._notices):
            for offset, seed in notice.seeds():
                seed_index[seed].append((notice_id, offset + len(seed) - 1))
        automaton = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            automaton.add_word(seed, occurrences)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        return [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self._notices
        ]


def _find_nearby_spaces(text: str, position: int, radius: int) -> list[int]:
    return [
        i
        for i in range(max(0, position - radius), min(len(text), position + radius + 1))
        if text[i] == " "
    ]
