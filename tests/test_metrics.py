from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from aftercare.operators import metrics
from aftercare.operators.kaplan_meier import (
    kaplan_meier,
    build_life_table,
    fill_missing_days,
)
from aftercare.plans.evaluation.reports import concordance_index_approx
from aftercare.plans.quality.reports import (
    distinct_counts_approx,
    signal_quantiles_approx,
)
from aftercare.session import create_local_df
from tests import brute_force
from tests.builders import make_lake
from tests.comparison import collect_sorted_rows


def test_ranking_metrics_with_tied_risks(spark, many_tasks):
    rng = np.random.default_rng(5)
    risk = rng.random(800).round(2)
    scores_pdf = pd.DataFrame(
        {"group": "all", "risk": risk, "event": (rng.random(800) < risk).astype(int)}
    )
    result = metrics.ranking_metrics(
        spark.createDataFrame(scores_pdf), ["group"]
    ).first()
    expected = brute_force.ranking_metrics(scores_pdf.event, scores_pdf.risk)
    assert {name: result[name] for name in expected} == pytest.approx(
        expected, rel=1e-12
    )


def test_histogram_assigns_boundary_risk_to_upper_bin(spark):
    scores_df = create_local_df(
        spark,
        [("all", risk) for risk in (0.1, 0.2, 0.299999, 0.3, 0.4)],
        "name string, risk double",
    )
    assert collect_sorted_rows(
        metrics.compute_risk_histogram(scores_df, ["name"], bins=3), "bin", "row_count"
    ) == [(1, 1), (2, 2), (3, 2)]


def test_kaplan_meier_matches_hand_computed_values(spark):
    stays_df = create_local_df(
        spark,
        [("a", 2, 1), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1)],
        "name string, day int, event int",
    )
    life_table = fill_missing_days(
        build_life_table(stays_df, ["name"], col("day"), "event"), ["name"], lit(5)
    )
    curve = collect_sorted_rows(
        kaplan_meier(life_table, ["name"]),
        "time_days",
        "at_risk",
        "survival",
        "ci_lower",
        "ci_upper",
    )
    expected = [
        (1, 4, 1, 1, 1),
        (2, 4, 0.75, 0.1279, 0.9605),
        (3, 2, 0.375, 0.0110, 0.8080),
        (4, 1, 0, 0, 0),
        (5, 0, 0, 0, 0),
    ]
    np.testing.assert_allclose(curve, expected, atol=1e-4)


def test_approx_distinct_counts_are_zero_for_empty_tables(spark, tmp_path):
    estimates_df = distinct_counts_approx(spark, make_lake(tmp_path))
    assert (
        collect_sorted_rows(estimates_df, "value_count", "distinct_estimate")
        == [(0, 0)] * 9
    )
