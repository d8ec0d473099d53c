"""Reference implementations that define the operators' expected output, written for clarity over performance."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, length: int) -> list[Sequence]:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def compute_repeat_masks(
    sequences: Sequence[bytes | tuple], length: int
) -> list[list[bool]]:
    """Return a mask per sequence, flagging elements in any window that occurs at least twice across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, length)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, window in enumerate(windows(sequence, length)):
            if counts[window] > 1:
                mask[start : start + length] = [True] * length
    return masks


def find_runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    groups = (
        list(group)
        for is_set, group in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(group[0], group[-1] + 1) for group in groups]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = tuple(split_words(lower_ascii(text)))
    return set(windows(words, min(shingle_size, len(words)))) if words else set()


def smallest_reachable(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(
    rows: Sequence[Sequence], shingle_size: int
) -> dict[int, int]:
    shingle_sets = [(row[0], shingle_set(row[1], shingle_size)) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return smallest_reachable([row[0] for row in rows], edges)
