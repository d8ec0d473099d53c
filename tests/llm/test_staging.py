"""Test cluster-specific behaviour: intermediate table storage and handling of skewed keys."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from aftercare.llm import staging
from aftercare.llm.mixing import MixConfig, allocate_word_budget
from aftercare.llm.quality_rules import evaluate_rules
from aftercare.session import get_shared_dir
from tests.llm.corpora import to_multiset, make_documents, make_text


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = staging.materialize(spark.range(10).repartition(2))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 10


def test_salted_join_distributes_skewed_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    joined_df = staging.salted_join(
        skewed_df,
        spark.range(-1, 20_000).selectExpr("id AS key", "2 * id AS value"),
        "key",
        "id",
    )
    partition_sizes = (
        joined_df.where("value = 2 * key")
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == skewed_df.where("key < 20000").count()
    assert partition_sizes.max() < 2 * partition_sizes.mean()


def test_results_are_unchanged_when_aggregates_exceed_broadcast_limit(
    spark, many_tasks, monkeypatch
):
    docs = make_documents(
        spark,
        [
            (n, make_text(60, n) + " #" * (n % 50), None, ("a", None, None)[n % 3])
            for n in range(600)
        ],
    )

    def compute_results():
        return to_multiset(
            allocate_word_budget(docs, MixConfig((1, 2), scale=1.2))
        ), to_multiset(evaluate_rules(docs))

    broadcast_results = compute_results()
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    assert compute_results() == broadcast_results
