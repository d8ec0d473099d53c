from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from aftercare import Lake, Settings
from aftercare.cli import main
from aftercare.plans.job import run_history
from aftercare.plans.registry import JOBS
from aftercare.streaming.clinical import live_labels
from tests.builders import make_admission, patient, make_source_table, write_export
from tests.comparison import collect_sorted_rows

ADMISSIONS = [
    make_admission(1, 1, "2150-01-01", "2150-01-05"),
    make_admission(2, 2, "2151-01-01", "2151-01-03"),
]
TABLE_ARGS = ["--tables", "admissions", "patients"]


@pytest.fixture
def base(spark, tmp_path):
    write_export(Lake(str(tmp_path)), "admissions", ADMISSIONS)
    write_export(
        Lake(str(tmp_path)), "patients", [patient(1), patient(2, anchor_age="30")]
    )
    return str(tmp_path)


def test_exit_statuses(base):
    assert main(["validate", base, *TABLE_ARGS]) == 2
    assert main(["ingest", base, "--datasets", "mimic_iv"]) == 2
    assert main(["validate", base, *TABLE_ARGS]) == 0
    assert main(["validate", base, "--datasets", "mimic_iv_note", "--skip-notes"]) == 1


def test_job_applies_settings_and_records_run_history(spark, base, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"cohort": {"min_age": 50}}))
    assert main(["ingest", base, *TABLE_ARGS, "--profile"]) == 0
    jobs = ["silver_admissions", "admityear_top5"]
    assert (
        main(
            [
                "run",
                f"file://{base}",
                *jobs,
                "--save",
                "--settings",
                str(settings_path),
                "--run-id",
                "nightly",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{base}/results/admityear_top5")
    ) == [(2150, 1)]

    (record,) = run_history(spark, Lake(base)).filter("run_id = 'nightly'").collect()
    assert (record.stage, record.status, record.row_count) == (
        "silver_admissions",
        "SUCCESS",
        1,
    )
    assert (
        json.loads(record.metrics).items()
        >= {"input_rows": 2, "matched_rows": 2, "avg_days": 4}.items()
    )

    capsys.readouterr()
    (part_file,) = tmp_path.glob("silver/admissions/*/*.parquet")
    assert main(["show", base, str(part_file.relative_to(tmp_path))]) == 0
    assert "duration_days: integer" in capsys.readouterr().out


def test_development_sample_can_be_ingested(base):
    assert main(["sample", base, f"{base}/development", *TABLE_ARGS]) == 0
    assert main(["ingest", f"{base}/development", *TABLE_ARGS]) == 0


def test_stream_processes_available_data_and_terminates(spark, base, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_source_table("admissions", ADMISSIONS), tmp_path / "landing/first.parquet"
    )
    assert main(["ingest", base, "--tables", "patients"]) == 0
    assert main(["stream", base, "readmission_labels", f"{base}/landing"]) == 0
    assert live_labels(spark, Lake(base)).read().count() == 2


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "overrides", [{"cohort": {"max_age": 1}}, {"notes": {"policy": "some"}}]
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises(ValueError, match="max_age|notes.policy"):
        Settings.from_dict(overrides)
