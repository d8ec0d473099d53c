from __future__ import annotations

import pytest

from aftercare import Settings
from aftercare.operators import signals
from aftercare.plans.job import RunRecord
from aftercare.plans.silver import jobs as silver
from aftercare.sources.files import Files
from tests import builders
from tests.builders import (
    CREATININE,
    HR,
    SBP,
    make_admission,
    make_lake,
    patient,
    make_reading,
)
from tests.comparison import collect_sorted_rows

NOON = "2150-01-01 12:00:00"

STAYS = {
    "patients": [patient(1)],
    "admissions": [
        make_admission(1, 1, NOON, "2150-01-05 12:00:00"),
        make_admission(2, 1, "2150-03-01 22:00:00", "2150-03-02 02:00:00"),
    ],
}

BOUNDARY_READINGS = [
    make_reading(1, HR, "2150-01-01 11:59:59", "50"),
    make_reading(1, HR, NOON, "60"),
    make_reading(1, HR, "2150-01-02 11:59:59", "70"),
    make_reading(1, HR, "2150-01-02 12:00:00", "80"),
    make_reading(1, HR, "2150-01-05 12:00:00", "90"),
    make_reading(1, HR, "2150-01-05 12:00:01", "100"),
    make_reading(2, HR, "2150-03-02 02:00:00", "110"),
    make_reading(2, HR, "2150-03-02 02:00:01", "120"),
    make_reading(1, builders.HR_ALARM, NOON, "130"),
]


def test_24h_window_is_half_open_and_truncated_at_discharge(spark, tmp_path):
    lake = make_lake(tmp_path, **STAYS, chartevents=BOUNDARY_READINGS)
    vitals_df = silver.silver_vitals_24h(spark, lake)
    assert collect_sorted_rows(
        vitals_df, "hadm_id", "hr_min", "hr_max", "sbp_count", "sbp_mean"
    ) == [
        (1, 60, 70, 0, None),
        (2, 110, 110, 0, None),
    ]
    run_record = RunRecord.load(Files(spark), lake, "silver_vitals_24h")
    assert run_record.metrics == {"input_rows": 9, "item_rows": 8, "window_rows": 3}
    assert (tmp_path / "lake/silver/chartevents_agg/admityear=2150").is_dir()


def test_whole_stay_window_includes_discharge_timestamp(spark, tmp_path):
    vitals_df = silver.vitals_whole_stay(
        spark, make_lake(tmp_path, **STAYS, chartevents=BOUNDARY_READINGS)
    )
    assert collect_sorted_rows(
        vitals_df, "hadm_id", "hr_min", "hr_max", "hr_count"
    ) == [(1, 60, 90, 4), (2, 110, 110, 1)]


@pytest.mark.parametrize("inlined_items", [1_000, 2])
def test_limits_are_inclusive_and_fahrenheit_is_converted(
    spark, tmp_path, monkeypatch, inlined_items
):
    monkeypatch.setattr(signals, "MAX_INLINED_ITEMS", inlined_items)
    events = [
        make_reading(1, SBP, NOON, value)
        for value in ("39.9", "40", "300", "300", "300.1", "high", None)
    ]
    events += [
        make_reading(1, builders.FAHRENHEIT, NOON, "104"),
        make_reading(1, builders.CELSIUS, NOON, "36"),
    ]
    vitals_df = silver.vitals_whole_stay(
        spark, make_lake(tmp_path, **STAYS, chartevents=events)
    )
    assert collect_sorted_rows(
        vitals_df, "sbp_min", "sbp_max", "sbp_count", "temperature_mean"
    ) == [(40, 300, 3, 38)]


def test_item_mapping_and_limits_are_configurable(spark, tmp_path):
    settings = Settings(
        item_signals={str(builders.UNLISTED): "hr", str(SBP): "hr"},
        vital_limits={"hr": (0, 15)},
    )
    events = [
        make_reading(1, builders.UNLISTED, NOON, "10"),
        make_reading(1, SBP, NOON, "12"),
        make_reading(1, HR, NOON, "80"),
    ]
    vitals_df = silver.vitals_whole_stay(
        spark, make_lake(tmp_path, settings, **STAYS, chartevents=events)
    )
    assert collect_sorted_rows(vitals_df, "hr_mean", "sbp_count") == [(11, 0)]


def test_latest_lab_orders_by_timestamp_then_id_across_bigint_range(spark, tmp_path):
    lab_events = [
        make_reading(1, CREATININE, NOON, "1", labevent_id=2**63 - 1),
        make_reading(
            1, CREATININE, "2150-01-01 12:00:01", "2", labevent_id=-(2**63) + 1
        ),
        make_reading(1, CREATININE, "2150-01-01 12:00:01", "3", labevent_id=-(2**63)),
        make_reading(1, CREATININE, "2150-01-01 13:00:00", "pending", labevent_id=5),
        make_reading(None, CREATININE, "2150-01-01 14:00:00", "9", labevent_id=6),
    ]
    labs_df = silver.silver_labs_24h(
        spark, make_lake(tmp_path, **STAYS, labevents=lab_events)
    )
    assert collect_sorted_rows(
        labs_df, "creatinine_latest", "creatinine_count", "bun_latest", "bun_count"
    ) == [(2, 3, None, 0)]
