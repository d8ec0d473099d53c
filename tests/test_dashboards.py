from __future__ import annotations

from datetime import date
from aftercare.plans.dashboard import reports
from tests.builders import HR, make_admission, make_lake, patient, make_reading
from tests.comparison import collect_sorted_rows


def test_census_counts_patient_with_overlapping_stays_once(spark, tmp_path):
    admissions = [
        make_admission(
            1,
            1,
            "2150-01-01 23:00:00",
            "2150-01-03 01:00:00",
            ward=" east",
            hospital_expire_flag="1",
        ),
        make_admission(2, 1, "2150-01-02 08:00:00", "2150-01-02 09:00:00", ward="EAST"),
        make_admission(3, 2, "2150-01-02 09:00:00", "2150-01-02 08:00:00", ward="EAST"),
        make_admission(4, 3, "2150-01-02", None, ward="EAST"),
    ]
    assert collect_sorted_rows(
        reports.inpatient_census(spark, make_lake(tmp_path, admissions=admissions))
    ) == [
        ("EAST", date(2150, 1, 1), 1, 1, 1, 0, 0),
        ("EAST", date(2150, 1, 2), 2, 1, 1, 1, 0),
        ("EAST", date(2150, 1, 3), 1, 1, 0, 1, 1),
    ]


def test_census_has_one_row_per_day_for_long_stay(spark, tmp_path):
    lake = make_lake(
        tmp_path, admissions=[make_admission(1, 1, "2150-01-01", "2250-01-01")]
    )
    census_df = reports.inpatient_census(spark, lake)
    days = (date(2250, 1, 1) - date(2150, 1, 1)).days + 1
    assert collect_sorted_rows(
        census_df, "count(*)", "sum(stay_count)", "sum(admitted)", "sum(discharged)"
    ) == [(days, days, 1, 1)]


def test_worklist_ranks_by_descending_risk_and_shows_latest_reading(spark, tmp_path):
    admit_times = {1: "2150-01-30", 2: "2150-01-01", 3: "2150-01-30"}
    readings = [
        ("2150-01-02", "150"),
        ("2150-01-30", "70"),
        ("2150-01-30", "80"),
        ("2150-02-01", "90"),
    ]
    lake = make_lake(
        tmp_path,
        patients=list(map(patient, admit_times)),
        admissions=[
            make_admission(hadm_id, hadm_id, admittime, "2150-01-31")
            for hadm_id, admittime in admit_times.items()
        ],
        chartevents=[
            make_reading(2, HR, charttime, value) for charttime, value in readings
        ],
    )
    assert collect_sorted_rows(
        reports.discharge_worklist(spark, lake),
        "priority",
        "hadm_id",
        "ward",
        "status",
        "hr",
    ) == [
        (1, 2, "UNKNOWN", "Intervention", 80),
        (2, 1, "UNKNOWN", "Stable", None),
        (3, 3, "UNKNOWN", "Stable", None),
    ]
