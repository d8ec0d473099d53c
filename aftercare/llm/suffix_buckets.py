"""Sort a bucket of suffixes and compute each suffix's forward and backward match lengths."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftercare.llm.ragged import segment_ids, concat_ranges

_BATCH_ROWS = 8192


class PaddedStrings(NamedTuple):
    """Byte strings stored as matrix rows, zero-padded to a multiple of eight bytes."""

    matrix: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> PaddedStrings:
        sizes = pc.binary_length(column).to_numpy().astype(np.int64)
        padded = np.empty(len(sizes), f"S{sizes.max() // 8 * 8 + 8}")
        for start in range(0, len(sizes), _BATCH_ROWS):
            padded[start : start + _BATCH_ROWS] = column.slice(
                start, _BATCH_ROWS
            ).to_numpy()
        return cls(padded.view(np.uint8).reshape(len(sizes), -1), sizes)

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of rows."""
        lcp = np.minimum(self.sizes[left], self.sizes[right])
        for start in range(0, len(left), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            mismatches = self.matrix[left[batch]] != self.matrix[right[batch]]
            mismatches[:, -1] = True
            lcp[batch] = np.minimum(lcp[batch], mismatches.argmax(axis=1))
        return lcp

    def prefixes(self, rows: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        return [
            self.matrix[row, :size].tobytes()
            for row, size in zip(rows.tolist(), sizes.tolist())
        ]


def multikey_quicksort(strings: PaddedStrings) -> np.ndarray:
    """Return row indices in lexicographic order, following Bentley and Sedgewick (1997) with 8-byte keys.

    Each iteration does a three-way partition of every unsorted segment around a pivot, and the equal partition advances
    to the next key. String length is the final key, which distinguishes padding from real zero bytes.
    """
    key_matrix = strings.matrix.view(">u8")
    n_rows, width = key_matrix.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while len(starts):
        segment = segment_ids(sizes)
        rows = order[concat_ranges(starts, sizes)]
        depth = depths[segment]
        keys = key_matrix[rows, np.minimum(depth, width - 1)].astype(np.uint64)
        keys[depth == width] = strings.sizes[rows[depth == width]]
        pivot = keys[np.cumsum(sizes) - 1 - rng.integers(sizes)][segment]
        partition_ids = (keys >= pivot).view(np.int8) + (keys > pivot)

        sizes = np.bincount(
            3 * segment + partition_ids, minlength=3 * len(starts)
        ).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
        for partition in range(3):
            order[concat_ranges(starts[:, partition], sizes[:, partition])] = rows[
                partition_ids == partition
            ]
        unsorted = (sizes > 1) & (depths <= width)
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
    return order


class SortedBucket(NamedTuple):
    """Suffixes with their sort order and LCP array (each suffix's common prefix length with its predecessor)."""

    suffixes: PaddedStrings
    order: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, suffixes: PaddedStrings) -> SortedBucket:
        order = multikey_quicksort(suffixes)
        return cls(
            suffixes,
            order,
            np.append(0, suffixes.common_prefixes(order[:-1], order[1:])),
        )

    def reach_of_repeats(
        self, contexts: PaddedStrings, min_lcp: int, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how far each row's matches of at least ``min_length`` bytes extend into its suffix and its context.

        The context is the text on the other side of the suffix's start, read in the opposite direction. A match must
        include at least ``min_lcp`` bytes of the suffix. Suffixes with a common prefix are adjacent, and sorting such a
        group by context makes those with the longest common context adjacent too. This avoids an all-pairs comparison:
        groups are split by increasingly long prefixes, and only adjacent rows within each group are compared.
        """
        context_rank = np.argsort(multikey_quicksort(contexts))
        suffix_match_len, context_match_len = np.zeros((2, len(self.order)), np.int64)
        rows = self.order
        lcp = self.shared
        matches_prev = self.shared >= min_lcp
        while matches_prev.any():
            in_group = matches_prev | np.roll(matches_prev, -1)
            rows = rows[in_group]
            lcp = lcp[in_group]
            matches_prev = matches_prev[in_group]
            group_ids = np.cumsum(~matches_prev) - 1
            group_lcp = np.minimum.reduceat(
                np.where(matches_prev, lcp, min_length), np.flatnonzero(~matches_prev)
            )[group_ids]

            by_context = rows[np.argsort(group_ids << 32 | context_rank[rows])]
            right_idx = np.flatnonzero(matches_prev)
            context_lcp = contexts.common_prefixes(
                by_context[right_idx - 1], by_context[right_idx]
            )
            meets_min_length = context_lcp + group_lcp[right_idx] >= min_length
            right_idx = right_idx[meets_min_length]
            context_lcp = context_lcp[meets_min_length]
            for matched_rows in (by_context[right_idx - 1], by_context[right_idx]):
                suffix_match_len[matched_rows] = group_lcp[right_idx]
                context_match_len[matched_rows] = np.maximum(
                    context_match_len[matched_rows], context_lcp
                )
            matches_prev &= lcp > group_lcp
        return suffix_match_len, context_match_len

    def shared_with_boundaries(self) -> np.ndarray:
        """Return each row's maximum LCP with the first or last suffix, an upper bound on its LCP with other buckets."""
        sizes = self.suffixes.sizes[self.order]
        adjacent_lcp = self.shared[1:]
        lcp_with_first = np.minimum.accumulate(np.append(sizes[0], adjacent_lcp))
        lcp_with_last = np.minimum.accumulate(np.append(adjacent_lcp, sizes[-1])[::-1])[
            ::-1
        ]
        return np.maximum(lcp_with_first, lcp_with_last)[np.argsort(self.order)]
