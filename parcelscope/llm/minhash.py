"""MinHash LSH banding for shingle sets, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from parcelscope.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    unpack_lists,
)
from parcelscope.llm.tiles import Tile
from parcelscope.llm.words import GOLDEN, mix64

INITIAL_COMPARISONS = 8


@dataclass(frozen=True)
class LSHBanding:
    """Banding scheme for MinHash signatures of ``bands * rows`` hashes. Two sets collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> LSHBanding:
        """Choose the longest bands that reach ``recall`` at ``threshold``, to minimise false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each set and band. Every set must contain at least one shingle hash."""
        odd_hashes = shingles.astype(np.uint32) | 1
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN
        ).reshape(self.bands, self.rows)
        keys = np.tile(seeds[:, 0], (len(offsets) - 1, 1))
        for (band, _), multiplier in np.ndenumerate(seeds.astype(np.uint32) | 1):
            keys[:, band] = mix64(
                keys[:, band]
                + np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1])
            )
        return keys.view(np.int64)


def verified_collisions(
    threshold: Fraction, tile: Tile
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield edges between a tile's shingle sets that share a band key and meet the Jaccard ``threshold``.

    Pairs already in the same connected component are skipped, since their edge would not change the components.
    This limits a large cluster of near-duplicates to a few comparisons per set.
    """
    offsets, shingles = unpack_lists(tile.rows["shingles"])
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(unique_shingles), np.int8)
    for probe_idx, candidates in _find_candidate_pairs(tile):
        probe_shingles = shingles[offsets[probe_idx] : offsets[probe_idx + 1]]
        in_probe[probe_shingles], batch_size = 1, INITIAL_COMPARISONS
        while len(
            candidates := candidates[tile.labels[candidates] != tile.labels[probe_idx]]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            hits = in_probe[shingles[concat_ranges(offsets[batch], sizes[batch])]]
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            union_sizes = sizes[batch] + len(probe_shingles) - overlaps
            yield probe_idx, batch[
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ]
        in_probe[probe_shingles] = 0


def _find_candidate_pairs(tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and candidate indices of each of the first ``tile.n_residents`` rows that shares a band key."""
    offsets, keys = unpack_lists(tile.rows["keys"])
    order = np.argsort(keys)
    rows_by_key = offsets_to_parent_indices(offsets)[order]
    bucket_starts = np.searchsorted(keys[order], keys)
    bucket_sizes = np.searchsorted(keys[order], keys, side="right") - bucket_starts
    colliding_rows = np.unique(offsets_to_parent_indices(offsets)[bucket_sizes > 1])
    for probe_idx in colliding_rows[colliding_rows < tile.n_residents]:
        key_slice = slice(offsets[probe_idx], offsets[probe_idx + 1])
        candidates = np.flatnonzero(
            np.bincount(
                rows_by_key[
                    concat_ranges(bucket_starts[key_slice], bucket_sizes[key_slice])
                ]
            )
        )
        yield probe_idx, candidates[tile.meets_here(probe_idx, candidates)]
