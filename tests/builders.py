"""Builders for small source tables used in tests. All patients, notes and requests are synthetic."""

from __future__ import annotations

import csv
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from aftercare import Lake, Settings
from aftercare.operators.signals import LABS
from aftercare.sources.lake import ID_COLUMNS

Record = dict[str, Any]

COLUMNS = {
    "patients": "subject_id gender anchor_age anchor_year dod",
    "admissions": (
        "hadm_id subject_id admittime dischtime deathtime admission_type discharge_location "
        "insurance marital_status race ward hospital_expire_flag"
    ),
    "diagnoses_icd": "subject_id hadm_id seq_num icd_code icd_version",
    "d_items": "itemid label abbreviation linksto category unitname param_type",
    "chartevents": "subject_id hadm_id stay_id caregiver_id charttime storetime itemid value valuenum valueuom warning",
    "labevents": "labevent_id subject_id hadm_id itemid charttime storetime value valuenum valueuom comments",
    "discharge_notes": "note_id subject_id hadm_id note_type note_seq charttime storetime text",
    "eicu_patient": "patientunitstayid uniquepid hospitalid gender age hospitaldischargestatus",
    "eicu_vitalperiodic": (
        "vitalperiodicid patientunitstayid observationoffset temperature sao2 heartrate respiration systemicsystolic"
    ),
    "eicu_diagnosis": "diagnosisid patientunitstayid",
    "eicu_medication": "medicationid patientunitstayid drugordercancelled drugname",
    "score_requests": "request_id requested_at task body",
}

SBP, SPO2, HR, FAHRENHEIT, CELSIUS, RESP_RATE, HR_ALARM, UNLISTED = range(1, 9)
LAB_ITEMS = {lab: item for item, lab in enumerate(LABS, start=101)}
CREATININE = LAB_ITEMS["creatinine"]

_ABBREVIATIONS = {
    SBP: "SBP",
    SPO2: " spo2 ",
    HR: "HR",
    FAHRENHEIT: "Temperature",
    CELSIUS: "TEMPERATURE",
    RESP_RATE: "Resp_Rate",
    HR_ALARM: "HR Alarm",
} | {item: lab.title() for lab, item in LAB_ITEMS.items()}

ITEMS = [
    {
        "itemid": item,
        "label": f'Item "{item}", test',
        "abbreviation": name,
        "unitname": {FAHRENHEIT: "°F"}.get(item),
    }
    for item, name in _ABBREVIATIONS.items()
]


def patient(subject_id: int, **columns: Any) -> Record:
    return {
        "subject_id": subject_id,
        "gender": "F",
        "anchor_age": "60",
        "anchor_year": "2150",
        **columns,
    }


def make_admission(
    hadm_id: int, subject_id: int, admittime: str, dischtime: str | None, **columns: Any
) -> Record:
    times = {"admittime": admittime, "dischtime": dischtime}
    return {
        "hadm_id": hadm_id,
        "subject_id": subject_id,
        **times,
        "admission_type": "URGENT",
        **columns,
    }


def make_reading(
    hadm_id: int | None,
    itemid: int,
    charttime: str | None,
    valuenum: str | None,
    **columns: Any,
) -> Record:
    """Build a ``chartevents`` row, or a ``labevents`` row if ``labevent_id`` is given."""
    measurement = {
        "itemid": itemid,
        "charttime": charttime,
        "storetime": charttime,
        "valuenum": valuenum,
    }
    return {"subject_id": 1, "stay_id": 1, "hadm_id": hadm_id, **measurement, **columns}


def make_note(
    note_id: str,
    hadm_id: int | None,
    text: str | None,
    charttime: str | None = "2150-01-02",
) -> Record:
    return {
        "note_id": note_id,
        "subject_id": 1,
        "hadm_id": hadm_id,
        "charttime": charttime,
        "text": text,
    }


def make_request(
    request_id: int,
    task: str | None,
    body: Mapping[str, Any] | str | None,
    day: int = 1,
) -> Record:
    text = json.dumps(body) if isinstance(body, Mapping) else body
    return {
        "request_id": request_id,
        "requested_at": datetime(2158, 1, day, 23, 30),
        "task": task,
        "body": text,
    }


def make_source_table(name: str, rows: Sequence[Record]) -> pa.Table:
    types = dict.fromkeys([*ID_COLUMNS, "request_id"], pa.int64()) | {
        "requested_at": pa.timestamp("us")
    }
    return pa.Table.from_pylist(
        rows,
        pa.schema((key, types.get(key, pa.string())) for key in COLUMNS[name].split()),
    )


def make_lake(
    base_dir: Path, settings: Settings | None = None, **tables: Sequence[Record]
) -> Lake:
    """Create an empty lake backed by an extract of ``tables``. Omitted tables are empty, except for ``d_items``."""
    extract_dir = base_dir / "extract"
    extract_dir.mkdir(parents=True)
    for name in COLUMNS:
        rows = tables.get(name, ITEMS if name == "d_items" else [])
        pq.write_table(make_source_table(name, rows), extract_dir / f"{name}.parquet")
    return Lake(str(base_dir / "lake"), settings or Settings(), str(extract_dir))


def write_export(
    lake: Lake,
    name: str,
    rows: Sequence[Record],
    line_terminator: str = "\n",
    part: str = "",
) -> None:
    """Write a table's raw CSV export, or a single part file of the export if ``part`` is given."""
    path = Path(lake.raw_path(name), part)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file,
            COLUMNS[name].split(),
            extrasaction="ignore",
            lineterminator=line_terminator,
        )
        writer.writeheader()
        writer.writerows(rows)


class _DirtyValueGenerator(random.Random):
    """Generate random values, about one in eight of which is missing, whitespace-padded or malformed."""

    def spoiled(self, text: str, *dirty_values: str) -> str | None:
        return (
            self.choice([None, "", f" {text} ", *dirty_values])
            if self.random() < 0.125
            else text
        )

    def label(self, *labels: str) -> str | None:
        label = self.choice(labels)
        return self.spoiled(label, label.lower(), " ")

    def number(self, low: float, high: float) -> str | None:
        return self.spoiled(
            f"{self.uniform(low, high):.1f}",
            "NaN",
            "12,5",
            ">100",
            "1e2",
            "1e999",
            "-.5",
        )

    def whole(self, low: int, high: int) -> str | None:
        value = self.randint(low, high)
        return self.spoiled(str(value), f"{value}.7", "n/a", "1e1", "99999999999")

    def time(self, timestamp: datetime) -> str | None:
        return self.spoiled(
            str(timestamp),
            timestamp.isoformat(),
            str(timestamp.date()),
            "2154-02-30 10:15:00",
            f"{timestamp}Z",
        )

    def skewed(self, keys: Sequence[int]) -> int:
        """Return the first key (the hot key) a third of the time, otherwise a random one of ``keys``."""
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)


def make_dirty_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate all source tables with nulls, malformed values, duplicates, orphaned foreign keys, ties and hot keys."""
    rng = _DirtyValueGenerator(seed)
    return {
        "d_items": ITEMS,
        **_make_dirty_hospital_tables(rng),
        **_make_dirty_eicu_tables(rng),
        "score_requests": _make_dirty_requests(rng),
    }


def _make_dirty_hospital_tables(rng: _DirtyValueGenerator) -> dict[str, list[Record]]:
    first_seen = {
        subject_id: datetime(rng.randint(2152, 2159), rng.randint(1, 12), 1)
        for subject_id in range(1, 70)
    }
    patients = [
        patient(
            subject_id,
            gender=rng.label("M", "F"),
            anchor_age=rng.whole(5, 80),
            dod=rng.choice(
                [None, rng.time(start + timedelta(days=rng.randint(0, 500)))]
            ),
        )
        for subject_id, start in list(first_seen.items())[1:-3]
    ]
    admissions, admit_times = [], {}
    for hadm_id in rng.sample(range(1_000, 2_000), 240):
        subject_id = rng.skewed(list(first_seen))
        admit_times[hadm_id] = first_seen[subject_id] + timedelta(
            hours=6 * rng.randint(0, 400)
        )
        discharge_time = admit_times[hadm_id] + timedelta(
            hours=6 * rng.choice([-4, 1, 3, 4, 9, 14, 22, 60, 130, 1_500])
        )
        attributes = {
            "discharge_location": rng.label("HOME", "HOME HEALTH CARE", "SNF", "REHAB"),
            "insurance": rng.label("PRIVATE", "PUBLIC"),
            "ward": rng.label("CARDIOLOGY", "SURGERY"),
            "hospital_expire_flag": rng.whole(0, 1),
        }
        admissions.append(
            make_admission(
                hadm_id,
                subject_id,
                rng.time(admit_times[hadm_id]) or "",
                rng.time(discharge_time),
                **attributes,
            )
        )
    admit_times[9_999] = datetime(2155, 1, 1)

    def make_event(item_ids: Sequence[int]) -> Record:
        hadm_id = rng.skewed(list(admit_times))
        chart_time = admit_times[hadm_id] + timedelta(hours=6 * rng.randint(-1, 9))
        store_time = rng.time(
            chart_time + timedelta(days=rng.choice([0, 0, 0, 40, 900]))
        )
        nullable_hadm_id = rng.choice([hadm_id] * 9 + [None])
        return make_reading(
            nullable_hadm_id,
            rng.choice(item_ids),
            rng.time(chart_time),
            rng.number(10, 320),
            storetime=store_time,
        )

    codes = [
        "I21.4",
        "J189",
        "E119",
        "V707",
        "U071",
        "O9A1",
        "4280",
        "A0",
        "D50",
        "Z99",
    ]
    diagnoses = [
        {
            "subject_id": 1,
            "hadm_id": rng.skewed(list(admit_times)),
            "seq_num": rng.whole(1, 3),
            "icd_code": rng.label(*codes),
            "icd_version": rng.whole(9, 10),
        }
        for _ in range(600)
    ]
    words = 'Fever cough the PATIENT 5mg Übelkeit x-ray \r\n [**Name\n1**] a[**b**]c [** "so", é²'.split(
        " "
    )
    notes = [
        make_event([UNLISTED])
        | {
            "note_id": f"n{index}",
            "text": rng.spoiled(" ".join(rng.choices(words, k=length))),
        }
        for index, length in enumerate(rng.choices(range(30), k=200))
    ]
    readings = [make_event(range(SBP, UNLISTED + 1)) for _ in range(2_500)]
    return {
        "patients": [patient(1), *patients],
        "admissions": admissions,
        "diagnoses_icd": diagnoses + diagnoses[:50],
        "chartevents": readings + readings[:200],
        "labevents": [
            make_event([UNLISTED, *LAB_ITEMS.values()]) | {"labevent_id": n}
            for n in range(-1_000, 1_000)
        ],
        "discharge_notes": notes,
    }


def _make_dirty_eicu_tables(rng: _DirtyValueGenerator) -> dict[str, list[Record]]:
    stay_ids = range(1_000, 1_090)
    vital_columns = COLUMNS["eicu_vitalperiodic"].split()[3:]

    def make_key_rows(id_column: str, count: int) -> list[Record]:
        return [
            {id_column: row_id, "patientunitstayid": rng.skewed(stay_ids)}
            for row_id in range(count)
        ]

    return {
        "eicu_patient": [
            {
                "patientunitstayid": stay_id,
                "uniquepid": rng.label(f"P{stay_id // 2}"),
                "hospitalid": rng.skewed([1, 2, 3]),
                "gender": rng.label("Male", "Female", "Unknown"),
                "age": rng.label("> 89") if stay_id % 7 == 0 else rng.whole(10, 89),
                "hospitaldischargestatus": rng.label("Alive", "Expired"),
            }
            for stay_id in stay_ids[:-5]
        ],
        "eicu_vitalperiodic": [
            row
            | {"observationoffset": rng.label("-1", "0", "600", "1439", "1440")}
            | {name: rng.number(10, 320) for name in vital_columns}
            for row in make_key_rows("vitalperiodicid", 400)
        ],
        "eicu_diagnosis": make_key_rows("diagnosisid", 80),
        "eicu_medication": [
            row
            | {
                "drugordercancelled": rng.label("Yes", "No", "No"),
                "drugname": rng.label("ALFA", "BETA  2"),
            }
            for row in make_key_rows("medicationid", 200)
        ],
    }


def _make_dirty_requests(rng: _DirtyValueGenerator) -> list[Record]:
    requests = []
    for request_id in range(120):
        fields = {
            "age": rng.choice([45, 80.5, -3, rng.number(20, 90)]),
            "duration_days": rng.choice([0, 2, 30.25, True, [1], rng.number(-5, 40)]),
            "gender": rng.label("M", "F"),
            "discharge_location": rng.label("HOME", "SNF", "MOON"),
            "extra": {"age": 1},
        }
        body = json.dumps(fields, indent=rng.choice([None, 2]))
        dirty_body = rng.spoiled(body, body[:-1], f"[{body}]", body + body, "7")
        requests.append(
            make_request(
                request_id,
                rng.label("READMISSION", "Mortality", "other"),
                dirty_body,
                1 + request_id % 3,
            )
        )
    return requests + requests[:30] + requests[:1] * 70
