"""Test training jobs on synthetic tables against a NumPy reference, using features and labels from DuckDB."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from aftercare.plans.dashboard.reports import (
    current_inpatient_worklist,
    ward_risk_rollup,
)
from aftercare.plans.features.jobs import training_sample
from aftercare.plans.registry import STAGES
from aftercare.plans.statements import SqlStatements
from aftercare.plans.training import classifiers
from tests import brute_force
from tests.builders import make_admission, make_lake, patient
from tests.comparison import collect_sorted_rows, run_sql


def run_named_query(lake, name) -> pd.DataFrame:
    return run_sql(SqlStatements().sql(name), lake.extract_path).to_pandas()


def standardise_features(pdf, fit_summary):
    return (
        (pdf[fit_summary.index] - fit_summary["mean"])
        / fit_summary.sd.replace(0, np.inf)
    ).to_numpy()


def assert_cox_fit(fit_summary, train_pdf, time_column, event_column):
    np.testing.assert_allclose(
        fit_summary[["mean", "sd"]],
        train_pdf[fit_summary.index].agg(["mean", "std"]).T,
        atol=1e-9,
    )
    outcomes = (
        np.ceil(train_pdf[time_column].to_numpy()),
        train_pdf[event_column].to_numpy(),
    )
    coefficients = np.log(fit_summary.hazard_ratio.to_numpy())
    brute_force.assert_maximum(
        brute_force.cox_objective,
        coefficients,
        standardise_features(train_pdf, fit_summary),
        *outcomes,
    )


def test_backtest_trains_only_on_outcome_windows_closed_before_test_year(
    spark, tmp_path
):
    # Older patients are readmitted in January 2150 and younger patients in January 2151.
    patients = [patient(n, anchor_age=str(30 + n)) for n in range(24)]
    admissions = [
        make_admission(n, n, f"215{n % 2}-01-01", f"215{n % 2}-01-03")
        for n in range(24)
    ]
    readmitted_ids = [n for n in range(24) if (n >= 12) == (n % 2 == 0)]
    admissions += [
        make_admission(100 + n, n, f"215{n % 2}-01-10", "2153-01-01")
        for n in readmitted_ids
    ]
    admissions += [
        make_admission(200, 0, "2150-11-30", "2150-12-01 23:59:59"),
        make_admission(201, 2, "2150-11-30", "2150-12-02"),
    ]
    result = classifiers.yearly_model_backtest(
        spark, make_lake(tmp_path, patients=patients, admissions=admissions)
    )
    assert collect_sorted_rows(result.drop("brier")) == [
        ("mortality", 2150, 0, 0, 14, 0, None),
        ("mortality", 2151, 0, 0, 12, 0, None),
        ("mortality", 2153, 26, 0, 12, 0, None),
        ("readmission", 2150, 0, 0, 14, 6, None),
        ("readmission", 2151, 13, 6, 12, 6, 0.0),
        ("readmission", 2153, 26, 12, 12, 0, None),
    ]
