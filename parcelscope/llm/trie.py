"""A prefix tree over ordered sets of weighted tokens, for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from parcelscope.llm.batches import lengths_to_offsets, offsets_to_parent_indices

MAX_EDGE_TOKENS = 256
MAX_TABLE_CELLS = 1 << 25


class OrderedSets:
    """Sets stored as ascending runs of token ids. A token represents ``weights[token]`` elements.

    ``sizes`` also counts elements unique to one set, which need no token.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ):
        self.bounds = offsets
        self.tokens = tokens
        self.weights = weights
        self.sizes = sizes
        self._weight_before = lengths_to_offsets(weights[tokens])
        self._entries = offsets_to_parent_indices(offsets) * len(weights) + tokens

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def left_after_depth(self, set_ids: np.ndarray, depth: int) -> np.ndarray:
        return (
            self._weight_before[self.bounds[set_ids + 1]]
            - self._weight_before[self.bounds[set_ids] + depth]
        )

    def left_after_token(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._entries, set_ids * len(self.weights) + token, side="right"
        )
        return (
            self._weight_before[self.bounds[set_ids + 1]]
            - self._weight_before[suffix_starts]
        )

    def membership(self, start: int, stop: int) -> np.ndarray:
        """Return a boolean (token, set) membership matrix for the sets in ``[start, stop)``."""
        matrix = np.zeros((len(self.weights), stop - start), bool)
        matrix[
            self.tokens[self.bounds[start] : self.bounds[stop]],
            offsets_to_parent_indices(self.bounds[start : stop + 1]),
        ] = True
        return matrix


@dataclass
class Node:
    """A trie node with its incoming edge's tokens, the sets that end at it, and pruning bounds for its subtree."""

    edge: np.ndarray
    ending: np.ndarray
    most_left: int
    least_size: int
    children: list[Node] = field(default_factory=list)


def build_trie(sets: OrderedSets, n_sets: int) -> list[Node]:
    """Build a path-compressed trie of the first ``n_sets`` sets, which must be non-empty, and return its roots."""
    sorted_ids = np.array(
        sorted(range(n_sets), key=lambda set_id: sets[set_id].astype(">u4").tobytes())
    )
    roots: list[Node] = []
    stack = [(roots, sorted_ids, 0)]
    while stack:
        siblings, set_ids, depth = stack.pop()
        next_tokens = sets.tokens[sets.bounds[set_ids] + depth]
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(next_tokens)) + 1), len(set_ids)]
        ):
            subtree_ids = set_ids[start:stop]
            edge = _common_prefix(
                *(
                    sets[set_id][depth : depth + MAX_EDGE_TOKENS]
                    for set_id in subtree_ids[[0, -1]]
                )
            )
            remaining = sets.left_after_depth(subtree_ids, depth + len(edge))
            siblings.append(
                Node(
                    edge,
                    subtree_ids[remaining == 0],
                    remaining.max(),
                    sets.sizes[subtree_ids].min(),
                )
            )
            if remaining.any():
                stack.append(
                    (
                        siblings[-1].children,
                        subtree_ids[remaining > 0],
                        depth + len(edge),
                    )
                )
    return roots


def find_similar_sets(
    trie: list[Node], sets: OrderedSets, first_probe: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets with the probes (sets from ``first_probe`` on) whose Jaccard similarity reaches the threshold.

    The overlap with an edge is computed once for its whole subtree. A subtree is pruned for a probe as soon as the
    overlap so far, plus the shorter of the two remaining lengths, is too small even for the subtree's smallest set.
    """
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator
    batch_size = max(1, MAX_TABLE_CELLS // len(sets.weights))
    weights = sets.weights.astype(float)
    for start in range(first_probe, len(sets.sizes), batch_size):
        stop = min(start + batch_size, len(sets.sizes))
        membership, batch_probes = sets.membership(start, stop), np.arange(start, stop)
        stack = [(node, batch_probes, 0) for node in trie]
        while stack:
            node, probes, overlaps = stack.pop()
            overlaps = overlaps + (
                weights[node.edge] @ membership[node.edge].take(probes - start, axis=1)
            ).astype(np.int64)
            max_overlaps = overlaps + np.minimum(
                node.most_left, sets.left_after_token(probes, node.edge[-1])
            )
            can_match = overlap_factor * max_overlaps >= size_factor * (
                sets.sizes[probes] + node.least_size
            )
            if can_match.any():
                probes, overlaps = probes[can_match], overlaps[can_match]
                stack += [(child, probes, overlaps) for child in node.children]
                for set_id in node.ending:
                    size_sums = sets.sizes[probes] + sets.sizes[set_id]
                    yield set_id, probes[
                        overlap_factor * overlaps >= size_factor * size_sums
                    ]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    length = min(len(left), len(right))
    return left[: np.append(left[:length] != right[:length], True).argmax()]
