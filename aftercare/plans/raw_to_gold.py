"""Resumable pipeline from raw hospital exports to Gold."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aftercare.plans.bronze.ingest import ingest_table, get_stage_name
from aftercare.plans.bronze.validation import validate_bronze
from aftercare.plans.gold.dataset import write_gold
from aftercare.plans.gold.labels import admission_index
from aftercare.plans.job import RECORD_SCHEMA, SUCCESS, Job, RunRecord
from aftercare.plans.silver.jobs import (
    silver_admissions,
    silver_diagnoses,
    silver_labs_24h,
    silver_vitals_24h,
)
from aftercare.session import run_in_parallel, create_local_df
from aftercare.sources import catalog
from aftercare.sources.files import Files
from aftercare.sources.lake import Lake

log = logging.getLogger(__name__)

HOSPITAL_EXPORTS = catalog.select_exports([catalog.HOSPITAL])


def _require_valid_bronze(spark: SparkSession, lake: Lake) -> None:
    """Raise if Bronze doesn't match the exports, marking the failed tables for re-ingestion on restart."""
    with Job("bronze_validation", spark, lake) as job:
        report = validate_bronze(spark, lake, HOSPITAL_EXPORTS)
        job.report(**report.summary())
        if report.failed_tables:
            _invalidate_stages(
                job.files,
                lake,
                [
                    get_stage_name(catalog.EXPORTS[name])
                    for name in report.failed_tables
                ],
            )
            raise ValueError(
                f"Bronze doesn't match the exports: {', '.join(report.failed_tables)}"
            )


# Steps in execution order. Stages within a step depend only on earlier steps and run in parallel.
STEPS: list[dict[str, Callable[[SparkSession, Lake], object]]] = [
    {
        get_stage_name(export): partial(ingest_table, export=export)
        for export in HOSPITAL_EXPORTS
    },
    {"bronze_validation": _require_valid_bronze},
    {"silver_admissions": silver_admissions},
    {"silver_vitals_24h": silver_vitals_24h},
    {
        "silver_labs_24h": silver_labs_24h,
        "silver_diagnoses": silver_diagnoses,
        "admission_index": admission_index,
    },
    {"gold_dataset": write_gold},
]
STAGES = [stage for step in STEPS for stage in step]


def run_raw_to_gold(
    spark: SparkSession, lake: Lake, stop_after: str | None = None
) -> DataFrame:
    """Ingest and validate the exports, build Silver and Gold, and return the run record of each written table.

    Rerunning with the same ``lake.run_id`` skips successful stages whose output is intact. Any other stage
    reruns and overwrites its output, as do all subsequent steps. ``stop_after`` ends the run once the step
    containing that stage completes.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    fs = Files(spark)
    for step_index, step in enumerate(STEPS):
        pending_jobs = [
            job_fn
            for stage, job_fn in step.items()
            if not _is_finished(fs, lake, stage)
        ]
        if pending_jobs:
            _invalidate_stages(
                fs,
                lake,
                [
                    stage
                    for later_step in STEPS[step_index + 1 :]
                    for stage in later_step
                ],
            )
            run_in_parallel(spark, lambda job_fn: job_fn(spark, lake), pending_jobs)
        else:
            log.info("Already finished: %s", ", ".join(step))
        if stop_after in step:
            break
    records = filter(None, (RunRecord.load(fs, lake, stage) for stage in STAGES))
    schema = StructType.fromDDL(RECORD_SCHEMA)
    rows = [
        [getattr(record, name) for name in schema.names]
        for record in records
        if record.output_path
    ]
    return create_local_df(spark, rows, schema)


def _is_finished(fs: Files, lake: Lake, stage: str) -> bool:
    record = RunRecord.load(fs, lake, stage)
    if record is None or record.status != SUCCESS:
        return False
    return not record.output_path or fs.is_complete(record.output_path)


def _invalidate_stages(fs: Files, lake: Lake, stages: list[str]) -> None:
    """Mark ``stages`` for rerun. Call this before overwriting their inputs, in case the run is interrupted."""
    for record in filter(None, (RunRecord.load(fs, lake, stage) for stage in stages)):
        if record.status == SUCCESS:
            record.status = "OUTDATED"
            record.save(fs, lake)
