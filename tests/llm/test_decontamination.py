from __future__ import annotations

import random
import re

import pytest

from aftercare.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from aftercare.session import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import lower_ascii, find_runs, windows

COLUMNS = ["doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def normalised_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def expected_contamination(row, items, window_size):
    words = normalised_words(row[1])
    hit_mask = [False] * len(words)
    matched_ids = set()
    for item_id, text in items:
        length = min(window_size, len(normalised_words(text)))
        item_ngrams = set(windows(normalised_words(text), length)) if length else set()
        for start, ngram in enumerate(windows(words, length)):
            if ngram in item_ngrams:
                hit_mask[start : start + length] = [True] * length
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        row[0],
        len(words),
        sum(hit_mask),
        find_runs(hit_mask),
        item_ids,
        any(hit_mask) and 20 * sum(hit_mask) >= len(words),
    )


def test_handles_dirty_rows_and_benchmark_items(spark):
    items = [
        (10, make_text(20, 6).title()),
        (9, make_text(15, 6)),
        (9, "Word!"),
        (None, "12 5"),
        (3, None),
        (4, "?!"),
    ]
    rows = make_dirty_rows()
    result = find_contamination(
        with_clashing_columns(make_documents(spark, rows)),
        make_benchmark_df(spark, items),
    )
    assert to_multiset(result.select(*COLUMNS)) == to_multiset(
        expected_contamination(row, items, 13) for row in rows
    )


@pytest.mark.parametrize("automaton_bytes", [10_000, 150])
def test_matches_overlapping_items_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(1)

    def make_random_text(min_words, max_words):
        return " ".join(rng.choices("abcD", k=rng.randint(min_words, max_words)))

    items = [(item_id, make_random_text(3, 12)) for item_id in range(30)]
    rows = [
        (doc_id, f"{make_random_text(0, 30)}, unknown {make_random_text(0, 9)}")
        for doc_id in range(200)
    ]
    rule = ContaminationRule(window=5, automaton_bytes=automaton_bytes)
    result = find_contamination(
        make_documents(spark, rows), make_benchmark_df(spark, items), rule
    ).collect()
    assert to_multiset(
        [row[name] for name in COLUMNS] for row in result
    ) == to_multiset(expected_contamination(row, items, 5) for row in rows)
    benchmark_ngrams = {
        ngram
        for _, item in items
        for length in range(13)
        for ngram in windows(normalised_words(item), length)
    }
    for row in result:
        words = normalised_words(rows[row.doc_id][1])
        assert row.longest_match == max(
            length
            for length in range(13)
            if benchmark_ngrams.intersection(windows(words, length))
        )


def test_drops_contaminated_documents_and_strips_matches_from_long_documents(spark):
    item, short_item = make_text(13, 1), "the answer"
    texts = [
        f"{make_text(247, 2)} {item}",
        f"{make_text(248, 3)}\n{item}.",
        f"{make_text(99, 4)} {short_item}",
        None,
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    clean_df = decontaminate(
        docs, make_benchmark_df(spark, [(1, item), (2, short_item)])
    )
    expected_df = make_documents(
        spark, [(1, f"{make_text(248, 3)}\n."), (2, texts[2]), (3, None)]
    )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df) == to_multiset(with_clashing_columns(expected_df))


def test_handles_empty_benchmark_or_documents(spark):
    docs = make_documents(spark, make_dirty_rows())
    assert to_multiset(
        decontaminate(docs, make_benchmark_df(spark, []))
    ) == to_multiset(docs)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark_df(spark, [(1, "an item")])
        ).collect()
        == []
    )
