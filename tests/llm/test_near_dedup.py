from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from aftercare.llm.components import connected_components
from aftercare.llm.near_dedup import (
    FIRST_SURROGATE_ID,
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from aftercare.llm.shingles import ShingleSets, probe_orders
from aftercare.session import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    with_clashing_columns,
    words,
)
from tests.llm.definitions import (
    near_duplicate_components,
    shingle_set,
    smallest_reachable,
)


def expected_near_dedup(rows, shingle_size):
    component_ids = near_duplicate_components(rows, shingle_size)
    return to_multiset(
        (
            i,
            len(shingle_set(text, shingle_size)),
            component_ids[i],
            component_ids[i] == i,
        )
        for i, text, *_ in rows
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    shift = size // 9
    texts = [
        " ".join(f"{pair}-{offset + word}" for word in range(size))
        for pair in range(200)
        for offset in (0, shift)
    ]
    signatures = ShingleSets.of([text.encode() for text in texts], 1).signatures(
        probe_orders(240)
    )
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)


def test_connected_components_on_path_and_star_graphs(spark, many_tasks):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(20), 20)),
        *((1000, node) for node in range(100, 500)),
        (7, 7),
        (51, 50),
    ]
    component_ids = smallest_reachable([node for edge in edges for node in edge], edges)
    result = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert to_multiset(result) == to_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_clusters_variants_near_similarity_threshold(spark, many_tasks):
    rng = random.Random(0)
    texts = ["a b c d e", "A b c d e f", "a b c d e f g h", "one", "ONE", "one two"]
    for base_seed in range(4):
        for _ in range(60):
            variant = words(70, base_seed)
            for _ in range(rng.randint(2, 4)):
                variant[rng.randrange(70)] = str(rng.random())
            texts.append(" ".join(variant))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = group_near_duplicates(
        make_documents(spark, rows),
        SimilarityConfig(shingle_words=2, tile_shingles=1500),
    )
    assert 10 < sum(row[3] for row in expected_near_dedup(rows, 2)) < 200
    assert to_multiset(result) == expected_near_dedup(rows, 2)


def test_finds_near_duplicates_among_documents_with_shared_prefix(spark, many_tasks):
    texts = [
        " ".join(words(100, 0) + words(5 + 3 * (n // 2 % 15), 1 + n // 2) + [str(n)])
        for n in range(150)
    ]
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    assert to_multiset(
        group_near_duplicates(
            make_documents(spark, rows), SimilarityConfig(tile_shingles=1000)
        )
    ) == expected_near_dedup(rows, 5)


def test_handles_dirty_rows(spark):
    rows = make_dirty_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    result = group_near_duplicates(docs).collect()
    assert to_multiset(
        row for row in result if row.doc_id is not None
    ) == expected_near_dedup(rows[:-3], 5)
    null_id_results = [
        (row.kept, min(row.component_id, FIRST_SURROGATE_ID))
        for row in result
        if row.doc_id is None
    ]
    assert sorted(null_id_results) == [
        (False, 6),
        (True, FIRST_SURROGATE_ID),
        (True, FIRST_SURROGATE_ID),
    ]

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in (*range(1, 9), -9, 20, 21, None, None)
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
