"""An index for finding 64-bit fingerprints within a given Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). In Gray code order, adjacent entries share most of their leading bits. Each tree node stores the bits that
are common to all its descendants and not already stored by an ancestor. A search accumulates the Hamming
distance as it descends and prunes a subtree as soon as the threshold is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BRANCHING_FACTOR = 4
_STEP_ROWS = 1 << 14


class GrayIndex:
    """A search tree over entries in Gray code order, given as unsigned ``bits``.

    If ``masks`` is given, only the bits set in an entry's mask are compared, so one entry can represent a group
    of fingerprints.
    """

    def __init__(self, bits: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(bits) if masks is None else masks
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while not self._levels or len(bits) > 1:
            num_nodes = len(bits)
            bits, masks = (_group_by_parent(values) for values in (bits, masks))
            shared_masks = np.bitwise_and.reduce(masks & ~(bits ^ bits[:, :1]), axis=1)
            parent_masks = (
                shared_masks if len(shared_masks) > 1 else np.zeros_like(shared_masks)
            )
            self._levels.insert(0, (bits, masks & ~parent_masks[:, None], num_nodes))
            bits, masks = bits[:, 0], shared_masks

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and entry indices of all pairs within ``max_distance`` bits, in bounded-size batches."""
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, query_ids, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield query_ids, nodes
                continue
            if len(query_ids) > _STEP_ROWS:
                stack.append(
                    (
                        depth,
                        query_ids[_STEP_ROWS:],
                        nodes[_STEP_ROWS:],
                        distances[_STEP_ROWS:],
                    )
                )
                query_ids = query_ids[:_STEP_ROWS]
                nodes = nodes[:_STEP_ROWS]
                distances = distances[:_STEP_ROWS]
            bits, masks, num_nodes = self._levels[depth]
            diff_bits = (
                bits.take(nodes, axis=0) ^ queries[query_ids, None]
            ) & masks.take(nodes, axis=0)
            child_distances = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            matches = np.flatnonzero(child_distances <= max_distance)
            children = (
                nodes[matches // _BRANCHING_FACTOR] * _BRANCHING_FACTOR
                + matches % _BRANCHING_FACTOR
            )
            matches = matches[children < num_nodes]
            children = children[children < num_nodes]
            if len(matches):
                stack.append(
                    (
                        depth + 1,
                        query_ids[matches // _BRANCHING_FACTOR],
                        children,
                        child_distances[matches],
                    )
                )


def _group_by_parent(values: np.ndarray) -> np.ndarray:
    """Reshape to one row per parent. Padding repeats the last value, so the last row's shared bits are unchanged."""
    return np.pad(values, (0, -len(values) % _BRANCHING_FACTOR), "edge").reshape(
        -1, _BRANCHING_FACTOR
    )
