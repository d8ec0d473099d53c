from __future__ import annotations

import pytest

import corpus_pipeline
from aftercare.llm.staging import materialize
from aftercare.session import run_in_parallel, create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import split_words

BENCHMARK_ITEM = make_text(30, 999)

# Synthetic data: every third text is low quality, and "nitwit" is a placeholder for toxic content.
NOISE_SUFFIXES = ["", " $$$" * 40, " nitwit" * 3]
ROWS = [
    *(
        (n, make_text(80, n) + NOISE_SUFFIXES[n % 3], "en", f"source {n % 2}")
        for n in range(120, 240)
    ),
    (300, make_text(80, 120)),
    (301, f"{make_text(80, 123)} ba"),
    (302, f"{make_text(80, 302)} {BENCHMARK_ITEM}"),
]
CLEAN_DOC_IDS = set(range(120, 240, 3))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "with space"
    labeled_ids = range(120, 210)
    tables = {
        "documents": make_documents(spark, ROWS),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
        "labels": create_local_df(
            spark,
            [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in labeled_ids],
            "doc_id long, quality int, toxic int",
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_writes_only_clean_deduplicated_documents_to_token_files(spark, folder):
    output_rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {row.doc_id for row in output_rows} == CLEAN_DOC_IDS
    assert len(output_rows) == 1.5 * len(CLEAN_DOC_IDS)
    assert [row.start for row in output_rows[1:]] == [
        row.start + row.n_tokens for row in output_rows[:-1]
    ]


def test_each_stage_handles_dirty_rows(spark, folder):
    rows = make_dirty_rows()
    docs = materialize(with_clashing_columns(make_documents(spark, rows)))
    stages = dict(corpus_pipeline.STAGES).values()
    *stage_dfs, output_df = run_in_parallel(
        spark, lambda stage: stage(spark, docs, folder), stages
    )
    assert [df.dtypes for df in stage_dfs] == [docs.dtypes] * 4
    filtered, deduped, decontaminated, mixed = (df.collect() for df in stage_dfs)
    assert to_multiset(filtered) == to_multiset(
        row for row in docs.collect() if split_words(row.text)
    )
    assert len(deduped) == len(rows) - 3
    assert to_multiset(decontaminated) == to_multiset(docs)
    mixed_word_count, input_word_count = (
        sum(len(split_words(row[1])) for row in table) for table in (mixed, rows)
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, abs=3)
    assert output_df.count() == len(rows)


def test_each_stage_handles_empty_input(spark, folder):
    docs = materialize(make_documents(spark, []))
    stages = dict(corpus_pipeline.STAGES).values()
    assert (
        run_in_parallel(
            spark, lambda stage: stage(spark, docs, folder).collect(), stages
        )
        == [[]] * 5
    )
