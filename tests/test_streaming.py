"""Test each stream on shuffled input split into three micro-batches, with restarts and a batch replay."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from aftercare.operators import signals
from aftercare.operators.labels import READMISSION_COLUMNS
from aftercare.plans.silver.jobs import silver_vitals_24h
from aftercare.plans.statements import SqlStatements
from aftercare.plans.tables import TableResolver
from aftercare.session import create_local_df
from aftercare.streaming import clinical
from aftercare.streaming.feeds import Feed
from aftercare.streaming.live_table import LiveTable
from tests.builders import (
    COLUMNS,
    HR,
    make_admission,
    make_lake,
    make_dirty_tables,
    patient,
    make_reading,
    make_source_table,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

TABLES = make_dirty_tables()


@pytest.fixture
def lake(tmp_path):
    return make_lake(tmp_path, **TABLES)


def write_landing_csv(path, table_name, rows):
    if path.suffix == ".parquet":
        pq.write_table(make_source_table(table_name, rows), path)
        return
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, COLUMNS[table_name].split(), extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(rows)


def run_stream(spark, lake, table_name, start_query, file_format="parquet"):
    rows = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
    landing_dir = Path(lake.path("landing"))
    landing_dir.mkdir(parents=True)
    for batch_id in range(3):
        write_landing_csv(
            landing_dir / f"{batch_id}.{file_format}", table_name, rows[batch_id::3]
        )
        if batch_id == 2:
            # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
            (commits_dir,) = Path(lake.path("live/_progress")).glob("*/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
        start_query(spark, lake, Feed(str(landing_dir), file_format)).awaitTermination()
    start_query(spark, lake, Feed(str(landing_dir), file_format)).awaitTermination()


def run_named_query(lake, name):
    return run_sql(SqlStatements().sql(name), lake.extract_path)


def test_bronze_ingests_rows_exactly_once_and_feeds_silver(spark, lake):
    source_df = lake.read_source(spark, "chartevents")
    expected_counts = collect_sorted_rows(
        silver_vitals_24h(spark, lake), "hadm_id", "2 * hr_count"
    )
    run_stream(spark, lake, "chartevents", clinical.start_bronze_ingest, "csv")
    expected_bronze_df = source_df.select(
        *(
            nullif(col(name).cast("string"), lit("")).alias(name)
            for name in source_df.columns
        )
    )
    assert_same_rows(
        spark.read.parquet(clinical.live_bronze_path(lake)), expected_bronze_df
    )
    assert (
        collect_sorted_rows(TableResolver(spark, lake).vitals, "hadm_id", "hr_count")
        == expected_counts
    )


def test_streaming_vitals_match_batch_output(spark, lake, many_tasks):
    run_stream(spark, lake, "chartevents", clinical.start_vitals, "csv")
    assert_same_rows(
        clinical.live_vitals(spark, lake).read(),
        run_named_query(lake, "silver_vitals_24h"),
    )


def test_readings_are_buffered_until_discharge(spark, tmp_path):
    lake = make_lake(
        tmp_path,
        patients=[patient(1)],
        admissions=[make_admission(1, 1, "2150-01-01", None)],
    )
    (landing_dir := tmp_path / "landing").mkdir()

    def run_and_collect_vitals():
        clinical.start_vitals(spark, lake, Feed(str(landing_dir))).awaitTermination()
        return collect_sorted_rows(
            clinical.live_vitals(spark, lake).read(), "hadm_id", "hr_mean", "hr_count"
        )

    early_readings = [
        make_reading(1, HR, "2150-01-01", "60"),
        make_reading(1, HR, "2150-01-03", "99"),
        make_reading(2, HR, "2150-02-01", "70"),
    ]
    write_landing_csv(landing_dir / "0.parquet", "chartevents", early_readings)
    assert run_and_collect_vitals() == []
    assert collect_sorted_rows(
        clinical.pending_readings(spark, lake).read(), "value"
    ) == [(60,), (70,)]

    completed_stays = [
        make_admission(1, 1, "2150-01-01", "2150-01-05"),
        make_admission(2, 1, "2150-02-01", "2150-02-05"),
    ]
    write_landing_csv(
        Path(lake.source_path("admissions")), "admissions", completed_stays
    )
    assert run_and_collect_vitals() == [(1, 60, 1), (2, 70, 1)]
    write_landing_csv(
        landing_dir / "1.parquet",
        "chartevents",
        [make_reading(1, HR, "2150-01-01", "80")],
    )
    assert run_and_collect_vitals() == [(1, 70, 2), (2, 70, 1)]


def test_pending_readings_are_not_rewritten_while_admissions_are_unchanged(
    spark, tmp_path
):
    lake = make_lake(
        tmp_path,
        patients=[patient(1)],
        admissions=[make_admission(1, 1, "2150-01-01", None)],
    )
    (landing_dir := tmp_path / "landing").mkdir()
    pending_table = clinical.pending_readings(spark, lake)
    for batch_id, value in enumerate(("60", "90", "90")):
        write_landing_csv(
            landing_dir / f"{batch_id}.parquet",
            "chartevents",
            [make_reading(1, HR, "2150-01-01", value)],
        )
        clinical.start_vitals(spark, lake, Feed(str(landing_dir))).awaitTermination()
    all_written_df = spark.read.option("recursiveFileLookup", True).parquet(
        pending_table.path
    )
    assert (
        collect_sorted_rows(all_written_df, "value")
        == collect_sorted_rows(pending_table.read(), "value")
        == [(60,), (90,), (90,)]
    )

    write_landing_csv(
        Path(lake.source_path("admissions")),
        "admissions",
        [make_admission(1, 1, "2150-01-01", "2150-01-05")],
    )
    clinical.start_vitals(spark, lake, Feed(str(landing_dir))).awaitTermination()
    assert collect_sorted_rows(
        clinical.live_vitals(spark, lake).read(), "hr_mean", "hr_count"
    ) == [(80, 3)]
    assert pending_table.read().isEmpty()


def test_out_of_order_lab_result_is_counted_without_replacing_latest(spark, lake):
    run_stream(spark, lake, "labevents", clinical.start_latest_labs)
    assert_same_rows(
        clinical.live_labs(spark, lake).read(),
        signals.latest_labs(TableResolver(spark, lake).lab_results()),
    )


def test_late_arriving_admissions_update_readmission_labels(spark, lake):
    run_stream(spark, lake, "admissions", clinical.start_readmission_labels)
    labels_df = clinical.live_labels(spark, lake).read().select(READMISSION_COLUMNS)
    assert_same_rows(labels_df, run_named_query(lake, "readmission_label"))


def test_live_table_upserts_handle_snapshots_replays_and_uncommitted_writes(
    spark, tmp_path
):
    table = LiveTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    state = {}
    for batch_id in (0, 1, 1, 2, 3, 4):
        updates = {batch_id: batch_id, batch_id + 1: batch_id}
        table.write(
            create_local_df(spark, updates.items(), "id int, value int"), batch_id
        )
        previous_state, state = state, state | updates
        assert dict(collect_sorted_rows(table.read())) == state
    (tmp_path / "changes/slot=4/_batch_4").unlink()
    assert dict(collect_sorted_rows(table.read())) == previous_state
    assert dict(collect_sorted_rows(table.read_before(1))) == {0: 0, 1: 0}


def test_live_table_without_keys_appends_batches_idempotently(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), snapshot_every=2)
    for batch_id in (0, 1, 1, 2, 2):
        table.write(create_local_df(spark, [(batch_id,), (7,)], "value int"), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (7,), (7,), (7,)]


def test_live_table_reuses_slot_directories(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    for batch_id in range(9):
        table.write(
            create_local_df(spark, [(batch_id % 4, batch_id)], "id int, value int"),
            batch_id,
        )
    assert dict(collect_sorted_rows(table.read())) == {0: 8, 1: 5, 2: 6, 3: 7}
    assert len(list(tmp_path.glob("*/*"))) == 6 + 3
