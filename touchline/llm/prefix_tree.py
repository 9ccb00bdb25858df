"""A compressed trie of globally ordered sets, used to run a Jaccard similarity join within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from touchline.llm import ragged

# Maximum size of the element-by-probe membership matrix shared by a batch of probes.
_TABLE_BYTES = 32 << 20


class IndexedSet(NamedTuple):
    """A set's ``elements`` that may occur in other sets, in ascending order, and its full cardinality ``size``."""

    elements: np.ndarray
    size: int


class Node:
    """A trie node with its edge label ``path``, the sets that end at it, and size bounds for its subtree."""

    def __init__(self, path: np.ndarray, min_size: int, max_length: int):
        self.path = path
        self.smallest = min_size
        self.longest = max_length
        self.children: dict[int, Node] = {}
        self.members: list[int] = []


class PrefixTree:
    """A trie in which sets with a common prefix share a path, so a probe's overlap with it is computed only once."""

    def __init__(self, members: Sequence[IndexedSet]):
        self._sizes = [member.size for member in members]
        all_elements = np.sort(np.concatenate([member.elements for member in members]))
        self._elements = all_elements[ragged.run_start_mask(all_elements)]
        self._roots: dict[int, Node] = {}
        for set_index, (elements, size) in enumerate(members):
            self._insert(set_index, np.searchsorted(self._elements, elements), size)

    def _insert(self, set_index: int, ranks: np.ndarray, size: int) -> None:
        children, suffix = self._roots, ranks
        while len(suffix):
            first_rank = int(suffix[0])
            node = children.setdefault(first_rank, Node(suffix, size, len(ranks)))
            prefix_length = _common_prefix_length(node.path, suffix)
            if prefix_length < len(node.path):
                child = node
                node = Node(node.path[:prefix_length], node.smallest, node.longest)
                child.path = child.path[prefix_length:]
                node.children[int(child.path[0])], children[first_rank] = child, node
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(ranks)
            )
            children = node.children
            suffix = suffix[prefix_length:]
            if not len(suffix):
                node.members.append(set_index)

    def join(
        self, probes: Sequence[IndexedSet], threshold: Fraction, anchors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for pairs with a Jaccard similarity of at least ``threshold``.

        A pair is included only if its first common element is in ``anchors``.
        """
        is_anchor = np.isin(self._elements, anchors)
        batch_size = max(1, _TABLE_BYTES // len(self._elements))
        for start in range(0, len(probes), batch_size):
            for set_index, matches in self._walk(
                probes[start : start + batch_size], threshold, is_anchor
            ):
                yield set_index, start + matches

    def _walk(
        self, probes: Sequence[IndexedSet], threshold: Fraction, is_anchor: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with a batch of probes, pruning each once no set in the subtree can reach ``threshold``."""
        sizes = np.array([probe.size for probe in probes])
        n_elements = len(self._elements)
        probe_indices = ragged.segment_ids(
            np.array([len(probe.elements) for probe in probes])
        )
        elements = np.concatenate([probe.elements for probe in probes])
        ranks = np.searchsorted(self._elements, elements).clip(max=n_elements - 1)
        is_indexed = self._elements[ranks] == elements
        membership = np.zeros((n_elements, len(probes)), bool)
        membership[ranks[is_indexed], probe_indices[is_indexed]] = True
        flat_keys = probe_indices[is_indexed] * n_elements + ranks[is_indexed]
        ends = np.searchsorted(flat_keys, np.arange(1, len(probes) + 1) * n_elements)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * (threshold.numerator + threshold.denominator)
                >= threshold.numerator * size_sum
            )

        stack = [
            (node, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for node in self._roots.values()
        ]
        while stack:
            node, depth, active, parent_overlap = stack.pop()
            depth += len(node.path)
            hits = (
                membership[node.path]
                if len(active) == len(probes)
                else membership[node.path][:, active]
            )
            overlap = parent_overlap + hits.sum(axis=0, dtype=np.int32)
            remaining = ends[active] - np.searchsorted(
                flat_keys, active * n_elements + node.path[-1], side="right"
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(remaining, node.longest - depth),
                sizes[active] + node.smallest,
            )
            newly_overlapping = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            is_candidate[newly_overlapping] = is_anchor[
                node.path[hits[:, newly_overlapping].argmax(axis=0)]
            ]
            if is_candidate.any():
                active, overlap = active[is_candidate], overlap[is_candidate]
                for set_index in node.members:
                    yield set_index, active[
                        meets_threshold(overlap, sizes[active] + self._sizes[set_index])
                    ]
                stack += (
                    (child, depth, active, overlap) for child in node.children.values()
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
