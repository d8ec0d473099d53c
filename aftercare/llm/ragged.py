"""NumPy helpers for processing batches of texts as ragged arrays (one flat array plus offsets)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Tasks process text in chunks of this size so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# Lookup table mapping ASCII whitespace to 0 and every other byte to 1.
NON_SPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))

# SplitMix64 increment and multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_ROW_OVERHEAD_BYTES = 128


class Texts(NamedTuple):
    """Texts packed into one buffer, with a newline before each text and eight newlines of trailing padding."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Texts:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes + 1)
        return cls(b"\n".join([b"", *texts, b"\n" * 7]), ends - sizes, ends)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def words(self, word_bytes: bytes = NON_SPACE_BYTES) -> Words:
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = bounds[0::2].copy()
        return Words(
            starts,
            bounds[1::2].copy(),
            np.append(np.searchsorted(starts, self.starts), len(starts)),
        )


class Words(NamedTuple):
    """Byte ranges of the words in a buffer. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def chunk_bounds(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes`` sum to roughly ``chunk_bytes``."""
    chunk_ids = sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // chunk_bytes
    return pairwise([*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(sizes)])


def iter_chunks(
    batches: Iterable[Rows], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or record batches with a ``text`` column, into chunks of roughly ``chunk_bytes``."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for start, end in chunk_bounds(pc.binary_length(texts).to_numpy(), chunk_bytes):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into row indices and values. Null lists are treated as empty."""
    return (
        segment_ids(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ``spans`` and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def to_span_lists(lists: pa.Array) -> list[list[tuple[int, int]]]:
    """Convert a :data:`SPANS_TYPE` array to a list of merged spans per row."""
    starts, ends = (field.to_numpy().tolist() for field in lists.flatten().flatten())
    offsets = sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    ).tolist()
    return [
        merge_spans(zip(starts[lo:hi], ends[lo:hi])) for lo, hi in pairwise(offsets)
    ]


def without_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove sorted, disjoint byte ``spans`` from ``text``."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))


def remove_word_spans(
    texts: Texts, words: Words, row: int, spans: Sequence[tuple[int, int]]
) -> bytes:
    """Remove sorted, disjoint word ``spans`` from text ``row``, preserving the separators around each span."""
    text_start = texts.starts[row]
    first = words.offsets[row]
    byte_spans = [
        (
            words.starts[first + start] - text_start,
            words.ends[first + end - 1] - text_start,
        )
        for start, end in spans
    ]
    return without_spans(texts.data[text_start : texts.ends[row]], byte_spans)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair ``(first, second)``."""
    return hash_uint64(
        first * _GOLDEN + np.asarray(second).astype(np.uint64, copy=False)
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return a view of each 8-byte sliding window as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def slice_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice of a :class:`Texts` buffer."""
    blocks = sliding_uint64(data)

    def hash_blocks(pos: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return combine(hash_uint64(blocks[pos] << excess_bits), remaining_bytes)

    hashes = hash_blocks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) // 8
    pos = np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(
        np.ones_like(long_idx), n_extra
    )
    hashes[long_idx] += segment_sums(
        hash_blocks(pos, np.repeat(ends[long_idx], n_extra) - pos),
        sizes_to_offsets(n_extra),
    )
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each full sliding window of ``window_size`` values."""
    hashes, current_size = combine(hashes, seed), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size = current_size + step
    return hashes


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window. Ties on the upper 32 bits go to the leftmost.

    Identical windows select the same offset, and adjacent windows usually select the same position.
    """
    low_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & low_mask).view(np.int64)
