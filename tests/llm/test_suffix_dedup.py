from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aftercare.llm.suffix_buckets import PaddedStrings, multikey_quicksort
from aftercare.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import compute_repeat_masks, find_runs


def expected_suffix_dedup(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    return to_multiset(
        (
            row[0],
            len(text),
            sum(mask),
            find_runs(mask),
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate),
        )
        for row, text, mask in zip(rows, texts, compute_repeat_masks(texts, min_length))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 8]), max_size=9).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = multikey_quicksort(
        PaddedStrings.of(pa.chunked_array([strings], pa.binary()))
    )
    assert [strings[index] for index in order] == sorted(strings)


def test_removes_only_duplicates_of_at_least_min_length(spark):
    passage = make_text(100, 1).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"({passage[:199]})"),
    ]
    result_df = remove_repeated_bytes(make_documents(spark, rows))
    assert to_multiset(result_df.select("doc_id", "n_removed")) == to_multiset(
        [(1, 200), (2, 200), (3, 0)]
    )


def test_dirty_rows_match_reference(spark):
    rows = make_dirty_rows()
    assert to_multiset(
        remove_repeated_bytes(with_clashing_columns(make_documents(spark, rows)))
    ) == expected_suffix_dedup(rows, 200)


@pytest.mark.parametrize(
    ("length", "weights"), [(1, (300, 1)), (11, (1, 1)), (24, (6, 1))]
)
def test_matches_across_bucket_boundaries(spark, many_tasks, length, weights):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\0", weights, k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert to_multiset(
        remove_repeated_bytes(make_documents(spark, rows), length, bucket_bytes=60)
    ) == expected_suffix_dedup(rows, length)


def test_shared_passage_with_random_padding_matches_reference(spark, many_tasks):
    rng = random.Random(0)
    passage = make_text(60, 2).encode("ascii", "ignore").decode()[:192]

    def make_padding():
        return "".join(rng.choices("abcd", k=12))

    rows = [
        (doc_id, make_padding() + passage + make_padding()) for doc_id in range(400)
    ]
    assert 0 < sum(row[2] > 0 for row in expected_suffix_dedup(rows, 200)) < 400
    assert to_multiset(
        remove_repeated_bytes(make_documents(spark, rows), bucket_bytes=3000)
    ) == expected_suffix_dedup(rows, 200)


def test_removes_long_single_character_runs(spark):
    result_df = remove_repeated_bytes(
        make_documents(spark, [(1, f"<{'a' * 1_000_000}|{'a' * 199}+{'a' * 300}>")])
    )
    assert to_multiset(result_df.select("removed_spans")) == to_multiset(
        [[[(1, 1_000_001), (1_000_202, 1_000_502)]]]
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).count() == 0
