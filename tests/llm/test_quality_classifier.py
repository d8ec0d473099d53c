from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from aftercare.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    filter_by_classifier,
)
from aftercare.llm.queries import read_corpus_table
from aftercare.session import create_local_df
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)
from tests.llm.definitions import split_words


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64("text") % 3 == 0
    held_out = labels.join(docs.where(is_held_out), "doc_id", "left_semi")
    scored = (
        classify_quality(docs, labels.subtract(held_out))
        .join(held_out, "doc_id")
        .toPandas()
    )
    assert scored.kept[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.98
    assert scored.kept[scored.quality == 0].mean() < 0.02
    assert scored.kept[scored.toxic == 1].mean() < 0.05
    assert ((scored.quality_score - scored.quality) ** 2).mean() < 0.01
    assert ((scored.toxic_score - scored.toxic) ** 2).mean() < 0.02


def test_held_out_accuracy_with_small_training_set(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    held_out = labels.join(
        docs.where(xxhash64("text") % 10 != 0), "doc_id", "left_semi"
    )
    scored = (
        classify_quality(docs, labels.subtract(held_out))
        .join(held_out, "doc_id")
        .toPandas()
    )
    assert scored.kept[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.98
    assert scored.kept[scored.quality == 0].mean() < 0.04
    assert scored.kept[scored.toxic == 1].mean() < 0.1


def test_one_example_of_each_class_gives_finite_scores(spark):
    docs = make_documents(spark, [(i, make_text(60, i)) for i in range(6)])
    scored = classify_quality(
        docs,
        make_labels_df(spark, [(0, 1, 0), (1, 0, 1)]),
        CoTrainingConfig(exchanges=0),
    ).collect()
    assert len(scored) == 6 and all(
        0 < row.quality_score < 1 and 0 < row.toxic_score < 1 for row in scored
    )


def test_config_rejects_single_fold():
    with pytest.raises(ValueError, match="two folds"):
        CoTrainingConfig(folds=1)


@pytest.mark.parametrize(("exchanges", "is_learned"), [(0, False), (2, True)])
def test_content_view_learns_unlabeled_word_from_metadata_pseudo_labels(
    spark, exchanges, is_learned
):
    # Synthetic ads. The "bonus" ads are unlabeled and share only their source with the labeled "offer" ads.
    doc_types = [("plain", "web"), ("offer", "ads"), ("plain", "web"), ("bonus", "ads")]
    rows = [
        (i, f"{make_text(40, i)} {doc_types[i % 4][0]}", "en", doc_types[i % 4][1])
        for i in range(1200)
    ]
    labels = [(i, 1 - i % 4, 0) for i in range(1200) if i % 4 < 2]
    docs = make_documents(
        spark, [*rows, (-1, f"{make_text(40, 9999)} bonus", "en", "unseen")]
    )
    scored = classify_quality(
        docs, make_labels_df(spark, labels), CoTrainingConfig(exchanges=exchanges)
    )
    ad_score, plain_score = (
        scored.where(col("doc_id") == doc_id).first().quality_content
        for doc_id in (-1, 2)
    )
    assert (ad_score < 0.1) == is_learned and plain_score > 0.9


def test_handles_dirty_rows_and_labels(spark):
    rows = make_dirty_rows() + [
        (i, make_text(60, i) + " !!!" * 30 * (i % 2)) for i in range(100, 160)
    ]
    labels = [(i, 1 - i % 2, None) for i in range(100, 150)] + [
        (101, 1, 7),
        (None, 0, 1),
        (999, 0, 1),
        (1, 1, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    scored = classify_quality(docs, make_labels_df(spark, labels)).collect()
    assert to_multiset([row.doc_id] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    kept_by_id = {row.doc_id: row.kept for row in scored}
    assert [kept_by_id[i] for i in (1, 2, 3, 20, *range(150, 160))] == [False] * 3 + [
        True
    ] + [True, False] * 5
    filtered_df = filter_by_classifier(
        docs.repartition(3), make_labels_df(spark, labels)
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) <= to_multiset(docs)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [row.doc_id] for row in scored if row.kept
    )


def test_handles_empty_labels_or_documents(spark):
    docs = make_documents(spark, make_dirty_rows())
    assert to_multiset(
        filter_by_classifier(docs, make_labels_df(spark, []))
    ) == to_multiset(r for r in docs.collect() if split_words(r.text))
    assert (
        classify_quality(
            make_documents(spark, []), make_labels_df(spark, [(1, 1, 0), (2, 0, 1)])
        ).collect()
        == []
    )
