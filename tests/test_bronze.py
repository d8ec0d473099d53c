from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from aftercare import Lake
from aftercare.plans.bronze import ingest
from aftercare.plans.bronze.validation import REPORT_LOCATION, validate_bronze
from aftercare.sources import catalog
from aftercare.sources.catalog import EXPORTS, select_exports
from aftercare.sources.csv import read_raw
from tests.builders import (
    ITEMS,
    make_note,
    make_dirty_tables,
    patient,
    make_reading,
    write_export,
)
from tests.comparison import collect_sorted_rows

# Synthetic values that CSV readers often parse incorrectly.
EDGE_CASE_VALUES = [
    'say "hi", then',
    "  padded\t",
    "back\\slash\\",
    '\\"',
    '""',
    "#no comment",
    "NULL",
    "Ü 発熱 🙂",
]
EDGE_CASE_NOTES = [
    *EDGE_CASE_VALUES,
    "one\ntwo",
    "one\r\ntwo\r\n",
    "\n\n",
    "lone\rreturn",
    '",\n"',
    "long\n" * 50_000,
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


def test_select_exports_filters_catalog():
    assert len(select_exports()) == 11
    assert len(select_exports(skip_notes=True)) == 10
    assert select_exports([catalog.ICU_NETWORK], ["vitalPeriodic", "admissions"]) == [
        EXPORTS["eicu_vitalperiodic"]
    ]


def test_ingest_preserves_raw_strings_and_overwrites_on_rerun(spark, lake):
    values = [*EDGE_CASE_VALUES, "", None]
    write_export(
        lake,
        "patients",
        [patient(subject_id, gender=value) for subject_id, value in enumerate(values)],
    )
    for _ in range(2):
        bronze_df = ingest.ingest_table(spark, lake, EXPORTS["patients"])
    assert collect_sorted_rows(bronze_df, "subject_id", "gender") == [
        (str(n), value or None) for n, value in enumerate(values)
    ]
    assert list(Path(lake.bronze_path("patients")).glob("*.snappy.parquet"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_preserves_multiline_notes(spark, lake, line_end):
    write_export(
        lake,
        "discharge_notes",
        [make_note(f"{n:02d}", 1, text) for n, text in enumerate(EDGE_CASE_NOTES)],
        line_end,
    )
    bronze_df = ingest.ingest_table(spark, lake, EXPORTS["discharge_notes"])
    assert [
        text for _, text in collect_sorted_rows(bronze_df, "note_id", "text")
    ] == EDGE_CASE_NOTES


def test_ingest_continues_after_table_failure(spark, lake):
    write_export(lake, "d_items", ITEMS)
    errors = ingest.ingest(spark, lake, select_exports(tables=["patients", "d_items"]))
    assert list(errors) == ["patients"]
    assert "patients.csv" in errors["patients"]
    profile_df = ingest.bronze_profile(spark, lake, [EXPORTS["d_items"]]).filter(
        "column_name = 'unitname'"
    )
    assert collect_sorted_rows(profile_df) == [
        ("d_items", "unitname", 6, "string", len(ITEMS), len(ITEMS) - 1, 2)
    ]


def test_typed_ingest_nulls_only_malformed_fields(spark, lake):
    rows = [
        make_reading(2**40, 1, " 2150-01-02T03:04:05", "1.5", warning="1.0"),
        make_reading(7, 2, "2150-02-30", "NaN"),
    ]
    write_export(lake, "chartevents", rows)
    typed_df = ingest.ingest_typed_chartevents(spark, lake)
    assert collect_sorted_rows(
        typed_df, "itemid", "hadm_id", "charttime", "valuenum", "warning"
    ) == [
        (1, 2**40, datetime(2150, 1, 2, 3, 4, 5), 1.5, 1),
        (2, 7, None, None, None),
    ]
    assert not Path(lake.bronze_path("chartevents")).exists()


def test_sample_spans_files_in_name_order(spark, lake):
    for part, subject_ids in {
        "a.csv": range(60),
        "b.csv": [],
        "c.csv": range(60, 120),
        "d.csv": range(120, 130),
    }.items():
        write_export(lake, "patients", list(map(patient, subject_ids)), part=part)
    target = Lake(lake.path("development"))
    assert collect_sorted_rows(
        ingest.write_raw_samples(spark, lake, [EXPORTS["patients"]], target)
    ) == [("patients", 99, 5, 0, 98)]
    assert len(Path(target.raw_path("patients")).read_text().splitlines()) == 100
    with pytest.raises(ValueError, match="must not replace"):
        ingest.write_raw_samples(spark, lake, [EXPORTS["patients"]], lake)


def test_validation_detects_each_failure_type(spark, lake):
    transforms = {
        "admissions": lambda df: df.withColumn("hadm_id", df.hadm_id.cast("int")),
        "patients": lambda df: df.filter("subject_id <> '1'"),
        "d_items": lambda df: df.select(df.columns[::-1]),
        "discharge_notes": lambda df: df,
    }
    tables = make_dirty_tables()
    for name in [*transforms, "labevents", "diagnoses_icd"]:
        write_export(lake, name, tables[name])
    for name, transform in transforms.items():
        writer = transform(
            read_raw(spark, lake.raw_path(name), EXPORTS[name].multiline)
        ).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(lake.bronze_path(name))
    Path(lake.bronze_path("diagnoses_icd")).write_text("made up, and not Parquet")

    report = validate_bronze(
        spark, lake, select_exports([catalog.HOSPITAL, catalog.NOTES])
    )
    columns = "table_name raw_exists bronze_exists rows_match columns_match all_bronze_string isnotnull(error) status"
    assert collect_sorted_rows(report.to_frame(spark), *columns.split()) == [
        ("admissions", True, True, True, True, False, False, "FAIL"),
        ("chartevents", False, False, False, False, False, True, "FAIL"),
        ("d_items", True, True, True, False, True, False, "FAIL"),
        ("diagnoses_icd", True, True, False, False, False, True, "FAIL"),
        ("discharge_notes", True, True, True, True, True, False, "PASS"),
        ("labevents", True, False, False, False, False, True, "FAIL"),
        ("patients", True, True, False, True, True, False, "FAIL"),
    ]
    saved_report = json.loads(Path(lake.path(REPORT_LOCATION)).read_text())
    assert (
        saved_report["total"],
        saved_report["passed"],
        saved_report["failed"],
        report.exit_status,
    ) == (7, 1, 6, 2)
