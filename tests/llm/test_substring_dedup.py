from __future__ import annotations

import random

import pytest

from aftercare.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
    words,
)
from tests.llm.definitions import compute_repeat_masks, find_runs, split_words


def assert_matches_reference(result_df, rows, window):
    texts = [tuple(split_words(row[1])) for row in rows]
    assert to_multiset(
        (*row[:4], split_words(row.text)) for row in result_df.collect()
    ) == to_multiset(
        (
            row[0],
            len(text),
            sum(mask),
            find_runs(mask),
            [word for word, is_duplicate in zip(text, mask) if not is_duplicate],
        )
        for row, text, mask in zip(rows, texts, compute_repeat_masks(texts, window))
    )


def test_removes_only_full_window_duplicates_and_preserves_surrounding_whitespace(
    spark,
):
    passage = words(35, 1)
    rows = [
        (1, f"Top\n\n{' '.join(passage)}\tend"),
        (2, "\n".join(passage)),
        (3, " ".join(passage[:34])),
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "Top\n\n\tend"), (2, ""), rows[2]]
    )


def test_dirty_rows_match_reference(spark):
    rows = make_dirty_rows()
    assert_matches_reference(
        remove_repeated_passages(with_clashing_columns(make_documents(spark, rows))),
        rows,
        35,
    )


@pytest.mark.parametrize(("window", "first_probe"), [(1, 9), (11, 2), (35, 9)])
def test_variable_length_passages_match_reference(
    spark, many_tasks, window, first_probe
):
    rng = random.Random(window)
    shared_words = words(2000, 0)

    def make_passage():
        start = rng.randrange(len(shared_words))
        return shared_words[start : start + rng.randrange(3 * window)] + words(
            rng.randrange(3), rng.random()
        )

    rows = [
        (
            doc_id,
            " ".join(word for _ in range(rng.randrange(4)) for word in make_passage()),
        )
        for doc_id in range(70)
    ]
    assert_matches_reference(
        remove_repeated_passages(make_documents(spark, rows), window, first_probe),
        rows,
        window,
    )


def test_corpus_without_duplicates_is_unchanged(spark):
    rows = [(doc_id, make_text(100, doc_id)) for doc_id in range(5)]
    assert to_multiset(
        remove_repeated_passages(make_documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
