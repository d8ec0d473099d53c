"""Command-line interface: ``aftercare <command> <base path> ...``.

The exit status is 0 on success, 1 if no table matches the filters, and 2 if a table failed but the run continued.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from aftercare.plans.bronze import ingest
from aftercare.plans.bronze.validation import (
    ALL_PASSED,
    NOTHING_SELECTED,
    SOME_FAILED,
    validate_bronze,
)
from aftercare.plans.gold.incremental import refresh_gold
from aftercare.plans.job import get_failed_stages
from aftercare.plans.raw_to_gold import STAGES as RUN_STAGES
from aftercare.plans.raw_to_gold import run_raw_to_gold
from aftercare.plans.registry import JOBS, STAGES
from aftercare.session import build_session
from aftercare.settings import Settings
from aftercare.sources import catalog
from aftercare.sources.files import Files
from aftercare.sources.lake import Lake
from aftercare.sources.parquet import read_table, write_table
from aftercare.streaming import clinical, requests
from aftercare.streaming.feeds import Feed

STREAMS = {
    "bronze_ingest": clinical.start_bronze_ingest,
    "vitals_24h": clinical.start_vitals,
    "latest_labs": clinical.start_latest_labs,
    "readmission_labels": clinical.start_readmission_labels,
    "score_requests": requests.start_scoring,
    "daily_risk_counts": requests.start_daily_counts,
}

Command = Callable[[SparkSession, Lake, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aftercare").setLevel(logging.INFO)
    lake = _build_lake(options)
    return options.command(
        build_session(f"aftercare {options.command_name}"), lake, options
    )


def _build_lake(options: argparse.Namespace) -> Lake:
    overrides = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    lake = Lake(options.base_path, Settings.from_dict(overrides), options.extract)
    return replace(lake, run_id=options.run_id) if options.run_id else lake


def _select_exports(options: argparse.Namespace) -> list[catalog.Export]:
    return catalog.select_exports(options.datasets, options.tables, options.skip_notes)


def _ingest(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Load the raw CSV exports into Bronze tables, with all columns as strings."""
    exports = _select_exports(options)
    if not exports:
        return NOTHING_SELECTED
    errors = ingest.ingest(spark, lake, exports)
    for export in exports:
        print(f"{export.name}: {errors.get(export.name, 'loaded')}")
    loaded = [export for export in exports if export.name not in errors]
    if options.profile and loaded:
        ingest.bronze_profile(spark, lake, loaded).show(1_000, truncate=False)
    return SOME_FAILED if errors else ALL_PASSED


def _validate(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Reconcile Bronze with the raw exports."""
    report = validate_bronze(spark, lake, _select_exports(options))
    report.to_frame(spark).show(len(catalog.EXPORTS), truncate=False)
    return report.exit_status


def _sample(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Copy the first records of the exports into a small development lake."""
    exports = [export for export in _select_exports(options) if not export.multiline]
    if not exports:
        return NOTHING_SELECTED
    ingest.write_raw_samples(spark, lake, exports, Lake(options.target)).show(
        len(exports)
    )
    return ALL_PASSED


def _raw_to_gold(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Run the Bronze, Silver and Gold stages on the hospital exports. Reuse a --run-id to resume."""
    print(f"Run id: {lake.run_id}")
    run_raw_to_gold(spark, lake, options.stop_after).drop("input_paths").show(
        truncate=False
    )
    return ALL_PASSED


def _run(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Run jobs and reports by name, in the order given."""
    for name in options.jobs:
        result_df = JOBS[name](spark, lake)
        if options.save:
            path = lake.path(f"results/{name}")
            write_table(result_df, path)
            result_df = read_table(spark, path, result_df.schema)
        print(name)
        result_df.show(options.rows)
    return SOME_FAILED if get_failed_stages(Files(spark), lake) else ALL_PASSED


def _refresh(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Merge new discharges, late results and new deaths from Bronze into the stored Silver and Gold tables."""
    refresh_gold(spark, lake, options.since)
    return ALL_PASSED


def _stream(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Run a streaming query that updates a table from files in a landing directory."""
    source = Feed(options.landing, options.format, poll_seconds=options.poll_seconds)
    STREAMS[options.stream](spark, lake, source).awaitTermination()
    return ALL_PASSED


def _show(spark: SparkSession, lake: Lake, options: argparse.Namespace) -> int:
    """Print the schema, row count and first rows of a stored table, partition or part file."""
    df = read_table(spark, lake.path(options.location))
    df.printSchema()
    print(f"{df.count()} rows")
    df.show(options.rows, vertical=options.vertical)
    return ALL_PASSED


def _format_job_list() -> str:
    lines = []
    for stage, jobs in STAGES.items():
        lines += [
            "",
            f"{stage}:",
            *(f"  {job.__name__}\n      {job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aftercare", description="Post-discharge analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command_name", required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("base_path", help="the lake: a local folder or a Hadoop URI")
    common.add_argument(
        "--settings",
        type=Path,
        help="JSON file with the settings that differ from the defaults",
    )
    common.add_argument(
        "--extract", help="folder of <table>.parquet files to read instead of Bronze"
    )
    common.add_argument(
        "--run-id", help="name under which the run is recorded; a new one by default"
    )

    filters = argparse.ArgumentParser(add_help=False)
    filters.add_argument("--datasets", nargs="+", default=(), choices=catalog.DATASETS)
    filters.add_argument("--tables", nargs="+", default=())
    filters.add_argument("--skip-notes", action="store_true")

    preview = argparse.ArgumentParser(add_help=False)
    preview.add_argument("--rows", type=int, default=20, help="rows to print")

    def add_cmd(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_cmd("ingest", _ingest, filters).add_argument(
        "--profile", action="store_true", help="also profile each column"
    )
    add_cmd("validate", _validate, filters)
    add_cmd("sample", _sample, filters).add_argument(
        "target", help="base path of the development lake"
    )
    add_cmd("raw-to-gold", _raw_to_gold).add_argument(
        "--stop-after", choices=RUN_STAGES, metavar="STAGE"
    )

    run_parser = add_cmd("run", _run, preview)
    run_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--save", action="store_true", help="also store each result as results/<job>"
    )
    run_parser.epilog = _format_job_list()

    since_help = "take the rows dated from this UTC time on as new, instead of those in new files"
    add_cmd("refresh", _refresh).add_argument(
        "--since", type=datetime.fromisoformat, help=since_help
    )

    stream_parser = add_cmd("stream", _stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "landing", help="folder into which complete files are moved"
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    stream_parser.add_argument(
        "--poll-seconds", type=int, help="keep running instead of ending once caught up"
    )

    show_parser = add_cmd("show", _show, preview)
    show_parser.add_argument(
        "location", help="below the base path, such as gold/analytical_dataset"
    )
    show_parser.add_argument("--vertical", action="store_true")
    return parser
