from __future__ import annotations

from collections import Counter

import pytest

from aftercare.llm.mixing import MixConfig, allocate_word_budget, mix_sources
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import split_words

RECIPE = MixConfig((3, 1, 2), scale=1.5)
SOURCES = ["Z", "a", "b", "b", "b", "b", "é", "b", "a", None]
ROWS = [
    (doc_id, make_text(5 + doc_id % 37, doc_id), "en", SOURCES[doc_id % 10])
    for doc_id in range(300)
]


def expected_source_targets(sizes, weights, scale):
    """Allocate the word budget by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = scale * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


def sum_by_key(pairs):
    sums = Counter()
    for key, count in pairs:
        sums[key] += count
    return sums


@pytest.mark.parametrize(
    ("rows", "slack"), [(ROWS, 0.5), (make_dirty_rows(), 1.5)], ids=["plain", "odd"]
)
def test_each_source_meets_its_target(spark, many_tasks, rows, slack):
    sizes = sum_by_key((row[3], len(split_words(row[1]))) for row in rows)
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    expected_targets = expected_source_targets(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)},
        1.5,
    )
    result = allocate_word_budget(
        with_clashing_columns(make_documents(spark, rows)), RECIPE
    ).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    allocated_words = sum_by_key((row.source, row.taken) for row in result)
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected_targets[row.source]),
        )
        assert abs(allocated_words[row.source] - row.target) <= slack
        epochs = allocated_words[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, ROWS)
    baseline = to_multiset(allocate_word_budget(docs, RECIPE))
    assert baseline == to_multiset(
        allocate_word_budget(make_documents(spark, ROWS[::-1]).repartition(5), RECIPE)
    )
    assert baseline != to_multiset(
        allocate_word_budget(docs, MixConfig((3, 1, 2), scale=1.5, seed=1))
    )


def test_accepts_weights_keyed_by_source_name(spark):
    result = allocate_word_budget(
        make_documents(spark, ROWS),
        MixConfig({"b": 3, None: 1, "absent": 9}, scale=0.2),
    ).collect()
    total_words = sum(row.size for row in result)
    allocated_words = +sum_by_key((row.source, row.taken) for row in result)
    assert allocated_words == pytest.approx(
        {"b": 0.15 * total_words, None: 0.05 * total_words}, abs=0.5
    )


def test_mixed_output_matches_word_allocation(spark):
    rows = [(100 + row[0], *row[1:]) for row in ROWS] + make_dirty_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    mixed_df = mix_sources(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    mixed_rows = mixed_df.collect()
    allocated_words = +sum_by_key(
        (row.doc_id, row.taken) for row in allocate_word_budget(docs, RECIPE).collect()
    )
    assert (
        sum_by_key((row.doc_id, len(split_words(row.text))) for row in mixed_rows)
        == allocated_words
    )
    for row in mixed_rows:
        assert row.n_chars == len(row.text)
        assert any(
            input_row[0] == row.doc_id and (input_row[1] or "").startswith(row.text)
            for input_row in rows
        )


def test_handles_empty_input_and_null_text(spark):
    assert allocate_word_budget(make_documents(spark, []), RECIPE).collect() == []
    assert to_multiset(
        allocate_word_budget(make_documents(spark, [(1, None)]), RECIPE)
    ) == to_multiset([(1, 0, 0, 0.0, 0, "web")])
