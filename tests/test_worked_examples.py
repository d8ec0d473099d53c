"""Test reports on a synthetic hospital dataset small enough to compute expected values by hand."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pytest import approx

from aftercare import Settings
from aftercare.plans.registry import JOBS
from aftercare.plans.tables import TableResolver
from aftercare.settings import RiskFormula
from aftercare.sources import catalog
from tests.builders import (
    CREATININE,
    HR,
    UNLISTED,
    make_admission,
    make_lake,
    make_note,
    patient,
    make_reading,
)
from tests.comparison import collect_sorted_rows

# The hazard is constant and the risk is 0.5, except for skilled nursing facility discharges, where the odds are 1 / e.
BASELINE_RISK_FORMULA = RiskFormula(
    0.0, 0.0, 0.0, location_terms={"SNF": (50, 10)}, shape=1.0
)

# Stays 1 to 3 are the cohort. Stay 1 is followed by a readmission after 10 days, and stay 3 by death after 20 days.
TABLES = {
    "patients": [
        patient(1),
        patient(2, dod="2150-02-27"),
        patient(3, anchor_age="12"),
        patient(4, anchor_age="n/a"),
    ],
    "admissions": [
        make_admission(
            1,
            1,
            "2150-01-01",
            "2150-01-05",
            hospital_expire_flag="0",
            discharge_location="HOME",
        ),
        make_admission(2, 1, "2150-01-15", "2150-01-17"),
        make_admission(3, 2, "2150-02-01", "2150-02-07", hospital_expire_flag="1"),
        make_admission(4, 3, "2150-02-01", "2150-02-07"),
        make_admission(5, 9, "2150-02-01", "2150-02-30"),
    ],
    "chartevents": [
        make_reading(1, HR, "2150-01-01", "60"),
        make_reading(1, HR, "2150-01-01", "999"),
        make_reading(1, HR, "2150-01-04", "90", storetime="2150-01-06"),
        make_reading(1, HR, "2150-01-06", "120"),
        make_reading(3, UNLISTED, None, "high"),
    ],
    "labevents": [
        make_reading(2, CREATININE, "2150-01-15", "1.5", labevent_id=1),
        make_reading(None, CREATININE, "2150-01-15", "2", labevent_id=2),
    ],
    "diagnoses_icd": [
        {
            "subject_id": 1,
            "hadm_id": 1,
            "seq_num": "1",
            "icd_code": " i10",
            "icd_version": "10",
        },
        {
            "subject_id": 1,
            "hadm_id": 2,
            "seq_num": "2",
            "icd_code": "I10",
            "icd_version": "10",
        },
        {
            "subject_id": 1,
            "hadm_id": 2,
            "seq_num": "3",
            "icd_code": "4019",
            "icd_version": "9",
        },
    ],
    "discharge_notes": [
        make_note("a", 1, "Chest pain"),
        make_note("b", 1, "Fever resolved", "2150-01-09"),
        make_note("c", 2, "the"),
    ],
    "eicu_patient": [
        {
            "patientunitstayid": 1,
            "uniquepid": "p",
            "hospitalid": 7,
            "gender": " female",
            "age": "> 89",
        },
        {
            "patientunitstayid": 2,
            "uniquepid": "p",
            "hospitalid": 7,
            "gender": "Unknown",
            "age": "17",
        },
    ],
    "eicu_vitalperiodic": [
        {
            "patientunitstayid": 1,
            "observationoffset": str(offset_minutes),
            "heartrate": str(heart_rate),
        }
        for offset_minutes, heart_rate in [(0, 70), (1439, 80), (1440, 200), (5, 10)]
    ],
    "eicu_medication": [
        {
            "patientunitstayid": stay_id,
            "drugname": drug_name,
            "drugordercancelled": cancelled,
        }
        for stay_id, drug_name, cancelled in [
            (1, "aspirin ", "No"),
            (1, "Aspirin", None),
            (2, "Aspirin", "yes"),
            (8, "", "No"),
        ]
    ],
}

READMISSION = "task = 'readmission'"


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    settings = Settings(
        readmission_formula=BASELINE_RISK_FORMULA,
        mortality_formula=BASELINE_RISK_FORMULA,
    )
    return make_lake(tmp_path_factory.mktemp("worked"), settings, **TABLES)


def test_integrity_audit_writes_foreign_key_violations(spark, lake):
    JOBS["source_integrity_audit"](spark, lake)
    violations = collect_sorted_rows(
        TableResolver(spark, lake).stored(catalog.FOREIGN_KEY_VIOLATIONS),
        "column_name",
        "reason",
        "record",
    )
    assert [
        (column, reason, json.loads(record)[column])
        for column, reason, record in violations
    ] == [
        ("hadm_id", "conflict", 3),
        ("itemid", "orphan", UNLISTED),
        ("patientunitstayid", "orphan", 8),
        ("subject_id", "orphan", 9),
    ]
