from __future__ import annotations

from datetime import datetime

import pytest

from aftercare import Settings
from aftercare.operators import ordered
from aftercare.plans.gold import labels
from aftercare.plans.statements import SqlStatements
from aftercare.settings import Cohort
from tests.builders import make_admission, make_lake, make_dirty_tables, patient
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

OVERLAPPING_STAYS = [
    make_admission(1, 1, "2150-01-01", "2150-01-10"),
    make_admission(2, 1, "2150-01-05", "2150-01-07"),
    make_admission(3, 1, "2150-01-10", None),
    make_admission(4, 1, "2150-01-13 00:00:00", "2150-01-13 09:00:00"),
]


def test_admission_index_keeps_completed_adult_overnight_stays(spark, tmp_path):
    admissions = [
        make_admission(1, 1, "2150-01-01 23:59:00", "2150-01-02 00:01:00"),
        make_admission(2, 1, "2150-02-01 00:00:00", "2150-02-01 23:59:59"),
        make_admission(3, 1, "2150-03-01", None),
        make_admission(4, 1, "2150-04-05", "2150-04-01"),
        make_admission(5, 2, "2150-12-31", "2151-01-05"),
        make_admission(6, 2, "2151-01-06", "2151-01-09"),
        make_admission(7, 3, "2150-01-01", "2150-01-05"),
    ]
    lake = make_lake(
        tmp_path,
        patients=[patient(1), patient(2, anchor_age="17.9")],
        admissions=admissions,
    )
    assert collect_sorted_rows(
        labels.admission_index(spark, lake), "hadm_id", "age", "duration_days"
    ) == [(1, 60, 1), (6, 18, 3)]


def test_split_years_are_configurable(spark, tmp_path):
    admissions = [
        make_admission(year, 1, f"{year}-12-30", f"{year + 1}-01-02")
        for year in (2150, 2151, 2152)
    ]
    settings = Settings(cohort=Cohort(last_train_year=2150, last_val_year=2151))
    index_df = labels.admission_index(
        spark,
        make_lake(tmp_path, settings, patients=[patient(1)], admissions=admissions),
    )
    assert collect_sorted_rows(index_df, "hadm_id", "split") == [
        (2150, "train"),
        (2151, "val"),
        (2152, "test"),
    ]


def test_readmission_label_at_horizon_boundaries(spark, tmp_path):
    expected_by_admittime = {
        "2150-01-10 00:00:00": (0, 30),
        "2150-01-10 06:00:00": (1, 1),
        "2150-01-22 12:00:00": (1, 12.5),
        "2150-02-09 00:00:00": (1, 30),
        "2150-02-09 00:00:01": (0, 30),
    }
    admissions = [make_admission(i, i, "2150-01-01", "2150-01-10") for i in range(6)]
    admissions += [
        make_admission(10 + i, i, admittime, "2150-06-01")
        for i, admittime in enumerate(expected_by_admittime)
    ]
    lake = make_lake(
        tmp_path, patients=list(map(patient, range(6))), admissions=admissions
    )
    first_stays_df = labels.readmission_label(spark, lake).filter("hadm_id < 10")
    outcomes = collect_sorted_rows(
        first_stays_df, "hadm_id", "readmission_event_30d", "readmission_time_days"
    )
    assert [outcome[1:] for outcome in outcomes] == [
        *expected_by_admittime.values(),
        (0, 30),
    ]


def test_overlapping_stay_masks_readmission_in_next_stay_label_but_not_asof_label(
    spark, tmp_path
):
    lake = make_lake(tmp_path, patients=[patient(1)], admissions=OVERLAPPING_STAYS)
    columns = ("hadm_id", "next_admittime", "readmission_event_30d")
    assert collect_sorted_rows(labels.readmission_label(spark, lake), *columns) == [
        (1, datetime(2150, 1, 5), 0),
        (2, None, 0),
    ]
    assert collect_sorted_rows(
        labels.readmission_label_asof(spark, lake), *columns
    ) == [
        (1, datetime(2150, 1, 13), 1),
        (2, datetime(2150, 1, 10), 1),
    ]


def test_mortality_time_is_measured_from_discharge_to_start_of_death_date(
    spark, tmp_path
):
    expected_by_dod = {
        "2150-01-05": (0, 365),
        "2150-01-10 23:00:00": (0, 365),
        "2150-01-11": (1, 1),
        "2151-01-10": (1, 364.5),
        "2151-01-11": (0, 365),
        "unknown": (0, 365),
    }
    patients = [patient(i, dod=dod) for i, dod in enumerate(expected_by_dod)]
    admissions = [
        make_admission(i, i, "2150-01-01", "2150-01-10 12:00:00")
        for i in range(len(expected_by_dod))
    ]
    labels_df = labels.mortality_label(
        spark, make_lake(tmp_path, patients=patients, admissions=admissions)
    )
    outcomes = collect_sorted_rows(
        labels_df, "hadm_id", "mortality_event_12m", "mortality_time_days"
    )
    assert [outcome[1:] for outcome in outcomes] == list(expected_by_dod.values())


@pytest.mark.parametrize(
    "job", [labels.readmission_label, labels.readmission_label_asof]
)
def test_labels_match_sql_when_subject_exceeds_max_window_rows(
    spark, tmp_path, monkeypatch, many_tasks, job
):
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 20)
    lake = make_lake(tmp_path, **make_dirty_tables())
    assert_same_rows(
        job(spark, lake), run_sql(SqlStatements().sql(job.__name__), lake.extract_path)
    )
