from __future__ import annotations

import random

import pytest

from aftercare.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import edit_distance, split_words


def expected_line_dedup(rows, max_edits, min_fuzzy_chars):
    def is_duplicate(line, other):
        is_fuzzy_candidate = (
            min(len(line), len(other)) >= min_fuzzy_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (
            is_fuzzy_candidate and edit_distance(line, other) <= max_edits
        )

    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            if split_words(line):
                removed_indices += (
                    [index]
                    if any(is_duplicate(line, other) for other in seen_lines)
                    else []
                )
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, len(lines), len(removed_indices), removed_indices, deduped_text


def apply_random_edits(line, rng, n_edits):
    for _ in range(n_edits):
        position = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:position]
            + rng.choice(["", "a", "😀"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "min_fuzzy_chars"), [(0, 1), (1, 1), (1, 16), (2, 3)]
)
def test_removes_lines_within_edit_distance_of_earlier_line(
    spark, many_tasks, max_edits, min_fuzzy_chars
):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        "a" * 17,
        *(make_text(20, size)[:size] for size in (1, 3, 14, 15, 16, 31, 32, 47)),
    ]

    def make_random_text():
        return "\n".join(
            apply_random_edits(rng.choice(base_lines), rng, rng.randint(0, 4))
            for _ in range(rng.randint(1, 6))
        )

    rows = [(doc_id, make_random_text()) for doc_id in rng.sample(range(-50, 50), 70)]
    result = find_duplicate_lines(
        make_documents(spark, rows), max_edits, min_fuzzy_chars
    )
    assert to_multiset(result) == to_multiset(
        expected_line_dedup(rows, max_edits, min_fuzzy_chars)
    )


def test_handles_dirty_rows(spark):
    long_line = make_text(30_000, 5)
    rows = [
        *make_dirty_rows(),
        (30, f"{long_line[:70_000]}!{long_line[70_000:]}\n\nend", "en", "web"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_texts = {make_text(70, 6): "", rows[-1][1]: "\nend"}
    expected_rows = [
        (row[0], deduped_texts.get(row[1], row[1]), *row[2:]) for row in rows
    ]
    assert to_multiset(remove_duplicate_lines(docs)) == to_multiset(
        with_clashing_columns(make_documents(spark, expected_rows))
    )
    assert to_multiset(find_duplicate_lines(docs).filter("doc_id = 1")) == to_multiset(
        [(1, 0, 0, [], None)]
    )


def test_deduplicates_many_lines_differing_by_one_character(spark, many_tasks):
    rows = [
        (doc_id, f"All rights reserved, edition {chr(0x4E00 + doc_id)} of this page")
        for doc_id in range(600)
    ]
    assert to_multiset(
        find_duplicate_lines(make_documents(spark, rows))
        .filter("n_removed = 0")
        .select("doc_id")
    ) == to_multiset([(0,)])


def test_handles_empty_input(spark):
    assert find_duplicate_lines(make_documents(spark, [])).collect() == []
