"""Task-local word shingle sets, with one-permutation MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aftercare.llm import ragged
from aftercare.llm.ragged import Texts


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_words: int) -> ShingleSets:
        """Build shingles of ``shingle_words`` consecutive words, with ASCII letters lowercased.

        A text with fewer words produces a single shingle, and a text with no words produces an empty set.
        """
        lowered = Texts.of(texts).lower()
        words = lowered.words()
        n_words = np.diff(words.offsets)
        padded_offsets = ragged.sizes_to_offsets(np.maximum(n_words, shingle_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], n_words)] = (
            ragged.slice_hashes(lowered.data, *words[:2])
        )
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes = ragged.window_hashes(padded, shingle_words)[
            ragged.concat_ranges(padded_offsets[:-1], n_shingles)
        ]

        offsets = ragged.sizes_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = ragged.run_starts(hashes)
        is_first[offsets[:-1][n_shingles > 0]] = True
        return cls(
            hashes[is_first],
            ragged.sizes_to_offsets(ragged.segment_sums(is_first, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return one hash per shingle set."""
        return ragged.segment_sums(
            ragged.combine(self.hashes, seed), self.offsets
        ).view(np.int64)

    def overlap(self, left: int, right: int) -> int:
        """Return the intersection size of the sets at rows ``left`` and ``right``."""
        merged = np.concatenate(
            [
                self.hashes[self.offsets[row] : self.offsets[row + 1]]
                for row in (left, right)
            ]
        )
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])

    def signatures(self, probes: np.ndarray) -> np.ndarray:
        """Compute one-permutation MinHash signatures: each set's minimum hash in ``len(probes)`` equal-width bins.

        An empty bin copies the first non-empty bin in its row of ``probes`` (optimal densification, Shrivastava 2017).
        The probability that two sets match in any given bin then equals their Jaccard similarity.
        """
        n_bins, sizes = len(probes), self.sizes
        bins = (
            ((self.hashes >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)
        ).view(np.int64)
        slots = ragged.segment_ids(sizes) * n_bins + bins
        is_min = ragged.run_starts(slots)
        min_hashes = np.zeros(len(sizes) * n_bins, np.uint64)
        filled = np.zeros(len(sizes) * n_bins, bool)
        min_hashes[slots[is_min]], filled[slots[is_min]] = self.hashes[is_min], True

        empty_slots = np.flatnonzero(~filled & np.repeat(sizes > 0, n_bins))
        empty_bins = empty_slots % n_bins
        for probe_bins in probes.T:
            if not len(empty_slots):
                break
            source_slots = empty_slots - empty_bins + probe_bins[empty_bins]
            min_hashes[empty_slots], still_empty = (
                min_hashes[source_slots],
                ~filled[source_slots],
            )
            empty_slots = empty_slots[still_empty]
            empty_bins = empty_bins[still_empty]
        return min_hashes.reshape(-1, n_bins)


def probe_orders(n_bins: int) -> np.ndarray:
    """Return each bin's probe sequence, a deterministic pseudorandom permutation of all bins."""
    return np.argsort(
        ragged.combine(np.arange(n_bins * n_bins, dtype=np.uint64), 1).reshape(
            n_bins, n_bins
        ),
        axis=1,
    )
