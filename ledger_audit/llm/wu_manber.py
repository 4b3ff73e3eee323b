"""Multi-pattern byte search based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

A window the length of the shortest pattern slides over the text. The hash of its last block of bytes gives the
distance it can shift without missing a match. When the shift is zero, that hash selects a bucket of patterns, the
hash of the window's first block narrows the bucket, and the remaining candidates are checked against the text.
Questions generated from the same template share a bucket, so buckets are kept sorted for binary search.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

_LANE_BYTES = 1024
_MAX_WINDOW = 255
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# (minimum pattern length, block size) for each group of patterns. A single short pattern would limit every shift,
# so each group gets its own tables.
_LENGTH_GROUPS = ((1, 1), (3, 2), (6, 4), (20, 8))


class PatternSearch:
    """Finds all matches of a set of non-empty patterns, including overlapping matches."""

    def __init__(self, patterns: Sequence[bytes]):
        min_lengths, block_sizes = zip(*_LENGTH_GROUPS)
        groups = (
            np.searchsorted(
                min_lengths, [len(pattern) for pattern in patterns], side="right"
            )
            - 1
        )
        self._tables = [
            _ShiftTable(patterns, np.flatnonzero(groups == group), block_sizes[group])
            for group in np.unique(groups)
        ]

    def occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern indices of all matches."""
        matches = np.fromiter(
            (match for table in self._tables for match in table.search(text)),
            (np.int64, 2),
        )
        return matches[:, 0], matches[:, 1]


class _ShiftTable:
    def __init__(self, patterns: Sequence[bytes], indices: np.ndarray, block: int):
        self._block = block
        window_size = min(_MAX_WINDOW, min(len(patterns[i]) for i in indices))
        self._last = window_size - block
        self._bits = min(26, (16 * len(indices) * window_size).bit_length())
        prefix_blocks = self._blocks(
            b"".join(patterns[i][:window_size] for i in indices)
        )
        starts = np.arange(len(indices)) * window_size
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(prefix_blocks[starts + offset])] = (
                self._last - offset
            )
        entries = zip(
            self._bucket(prefix_blocks, starts).tolist(),
            (patterns[i] for i in indices),
            indices.tolist(),
        )
        buckets, self._patterns, self._numbers = zip(*sorted(entries))
        self._buckets, self._prefixes = np.array(buckets), _find_longest_prefixes(
            self._patterns
        )
        self._longest = np.zeros(len(buckets), np.int64)
        np.maximum.at(
            self._longest,
            np.searchsorted(self._buckets, self._buckets),
            list(map(len, self._patterns)),
        )

    def _blocks(self, text: bytes) -> np.ndarray:
        """Return the block at each byte offset as an integer. The view is zero-copy, so unread blocks cost nothing."""
        return np.ndarray(
            max(len(text) - self._block + 1, 0), f"<u{self._block}", text, strides=1
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            blocks.astype(np.uint64) * np.uint64(_FIBONACCI_HASH_MULTIPLIER)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _bucket(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(blocks[starts + self._last]) << self._bits | self._hash(
            blocks[starts]
        )

    def _stops(self, blocks: np.ndarray) -> np.ndarray:
        """Return the offsets of zero-shift windows. The text is split into lanes that are scanned in lockstep."""
        window_count = len(blocks) - self._last
        starts = np.arange(0, window_count, _LANE_BYTES)
        ends = np.minimum(starts + _LANE_BYTES, window_count)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self._shifts[self._hash(blocks[starts + self._last])]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            active = starts < ends
            starts, ends = starts[active], ends[active]
        return np.concatenate(candidates)

    def search(self, text: bytes) -> Iterator[tuple[int, int]]:
        blocks = self._blocks(text)
        starts = self._stops(blocks)
        buckets = self._bucket(blocks, starts)
        lows, highs = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        non_empty = lows < highs
        for start, low, high in zip(
            starts[non_empty].tolist(),
            lows[non_empty].tolist(),
            highs[non_empty].tolist(),
        ):
            # Any match here is either the last pattern that sorts at or before the text, or a prefix of that pattern.
            index = (
                bisect_right(
                    self._patterns, text[start : start + self._longest[low]], low, high
                )
                - 1
            )
            while index >= low:
                if text.startswith(self._patterns[index], start):
                    yield start, self._numbers[index]
                index = self._prefixes[index]


def _find_longest_prefixes(sorted_patterns: Sequence[bytes]) -> list[int]:
    """For each pattern in the sorted buckets, return the index of its nearest preceding prefix, or -1 if none."""
    prefix_indices: list[int] = []
    for index, pattern in enumerate(sorted_patterns):
        candidate = index - 1
        while candidate >= 0 and not pattern.startswith(sorted_patterns[candidate]):
            candidate = prefix_indices[candidate]
        prefix_indices.append(candidate)
    return prefix_indices
