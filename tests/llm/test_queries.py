"""Test the queries on generated tables against their SQL equivalents, reference implementations or labels."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from aftercare.llm import queries
from aftercare.llm.pieces import get_tokenizer_path
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.definitions import compute_repeat_masks, find_runs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_sorted_rows(queries.read_corpus_table(spark, folder), "doc_id", "text")
    )


def encode_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.near_duplicates, queries.substring_dedup],
)
def test_query_matches_duckdb_sql(spark, data_dir, query):
    folder = str(data_dir / "sf0.01")
    assert_same_rows(
        query(spark, folder), run_sql(queries.get_duckdb_sql(query.__name__), folder)
    )


def test_token_counts(spark, folder, texts):
    counts = map(len, encode_texts(texts, queries.COUNTING_TOKENIZER))
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]


def test_token_files(spark, folder, texts):
    token_ids = [
        np.array([*encoded, 0], "<u4")
        for encoded in encode_texts(texts, queries.TRAINING_TOKENIZER)
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(queries.token_files(spark, folder)) == list(expected)


def test_suffix_array_dedup(spark, folder, texts):
    text_bytes = [text.encode() for text in texts.values()]
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, folder)) == [
        (
            doc_id,
            len(text),
            sum(mask),
            len(find_runs(mask)),
            sha256(np.delete(np.frombuffer(text, "u1"), mask)).hexdigest(),
        )
        for doc_id, text, mask in zip(
            texts, text_bytes, compute_repeat_masks(text_bytes, 200)
        )
    ]


def test_line_dedup_removes_duplicate_lines(spark, folder, texts):
    remaining_lines = []
    for doc_id, _, _, removed_indices, digest in collect_sorted_rows(
        queries.line_dedup(spark, folder)
    ):
        lines = [
            line
            for index, line in enumerate(texts[doc_id].split("\n"))
            if index not in removed_indices
        ]
        assert digest == sha256("\n".join(lines).encode()).hexdigest()
        remaining_lines += filter(str.strip, lines)
    assert len(remaining_lines) == len(set(remaining_lines))


def test_source_mix_upsamples_corpus_by_50_percent(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    assert mix.taken.sum() == pytest.approx(
        1.5 * mix["size"].sum(), abs=mix.source.nunique() / 2
    )


def test_quality_rules_match_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels_df = queries.read_corpus_table(spark, folder, "labels")
    results = (
        queries.quality_rules(spark, folder)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert results.kept[results.quality == 1].mean() > 0.98
    assert results.kept[results.quality == 0].mean() < 0.02
