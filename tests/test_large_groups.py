"""Verify that operators for large, skewed groups match their reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, zeroifnull

from aftercare.operators import lookup, ordered
from aftercare.operators.lookup import Lookup
from aftercare.operators.medians import (
    compute_column_medians,
    unpivot_features,
    with_median_band,
)
from aftercare.operators.sampling import sample_with_stratum_cap
from tests.comparison import assert_same_rows, collect_sorted_rows


def preceding_rows_window():
    return (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.fixture
def rows(spark, many_tasks):
    """Return skewed data: a hot key with half the rows, a null key, many small groups and some null amounts."""
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 5 > 0 THEN id % 101 END AS key",
        "id * 7919 % 3001 AS place",
        "IF(id % 7 = 0, NULL, id * 31 % 1009) AS amount",
    )


def test_running_totals(rows):
    expected = rows.withColumns(
        {
            "amount_before": zeroifnull(F.sum("amount").over(preceding_rows_window())),
            "amount_total": F.sum("amount").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(
        ordered.with_running_totals(rows, ["key"], ["place"], ["amount"]).select(
            expected.columns
        ),
        expected,
    )


@pytest.mark.parametrize("window_rows", [100, 10_000])
def test_row_number_and_preceding_min_match_window_functions(
    rows, monkeypatch, window_rows
):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", window_rows)
    numbered_df = ordered.with_row_number(rows, ["key"], ["place"], "number")
    assert_same_rows(
        numbered_df,
        rows.withColumn("number", count("*").over(preceding_rows_window()) + 1),
    )
    preceding_min_df = ordered.with_preceding_min(
        rows, ["key"], ["place"], "amount", "least"
    )
    assert_same_rows(
        preceding_min_df,
        rows.withColumn("least", F.min("amount").over(preceding_rows_window())),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_plain_join_and_splits_hot_key_across_partitions(
    spark, rows, how
):
    lookup_df = (
        spark.range(0, 100, 2)
        .selectExpr("id AS key", "-id AS detail")
        .union(spark.sql("SELECT NULL, 1"))
    )
    joined_df = Lookup(lookup_df, "key").join(rows, "place", how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    rows_per_partition = (
        joined_df.where("key = 50")
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_rows(rows_per_partition, "count")) < (600,)


@pytest.mark.parametrize(("keys", "broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_key_limit(
    spark, monkeypatch, capsys, keys, broadcast
):
    monkeypatch.setattr(lookup, "MAX_KEYS_IN_MEMORY", 10)
    Lookup(spark.range(keys), "id").join(spark.range(1_000), "id").explain(
        extended=True
    )
    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcast


def test_multi_pass_medians_are_exact(spark):
    rng, row_count = np.random.default_rng(1), 20_000
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=row_count),
            "odd_count": np.r_[np.nan, rng.normal(size=row_count - 1)],
            "two_values": np.repeat([0.0, 1.0], row_count // 2),
            "gap_in_the_middle": np.r_[
                rng.random(row_count // 2), 1e9 + rng.random(row_count // 2)
            ],
            "mostly_equal": np.where(
                rng.random(row_count) < 0.6, 5.0, rng.normal(size=row_count)
            ),
            "absent": np.nan,
        }
    )
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(5)
    expected = {
        name: (values.count(), values.median() if values.count() else None)
        for name, values in pdf.items()
    }
    assert compute_column_medians(df, list(pdf), max_values=20) == expected


def test_median_band_respects_max_values(spark):
    values_df = unpivot_features(spark.range(50_000), ["id"])
    assert (
        with_median_band(values_df, ["feature"], max_values=100)
        .where("value > low AND value < high")
        .count()
        <= 100
    )


def test_sample_is_independent_of_partitioning_and_capped_per_stratum(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id < 2000, 'small', 'large') AS stratum"
    )
    sample = collect_sorted_rows(
        sample_with_stratum_cap(df, "id", "stratum", share=0.1, cap=500, seed=42)
    )
    assert sample == collect_sorted_rows(
        sample_with_stratum_cap(
            df.repartition(3), "id", "stratum", share=0.1, cap=500, seed=42
        )
    )
    assert sample != collect_sorted_rows(
        sample_with_stratum_cap(df, "id", "stratum", share=0.1, cap=500, seed=43)
    )
    stratum_counts = pd.Series([stratum for _, stratum in sample]).value_counts()
    assert stratum_counts["large"] == 500
    assert stratum_counts["small"] == pytest.approx(200, abs=60)
