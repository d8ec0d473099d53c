"""Streaming jobs for bedside readings, lab results and admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from aftercare.operators import admissions, labels, signals
from aftercare.operators.frames import union_all
from aftercare.operators.lookup import Lookup, build_key_filter
from aftercare.plans.tables import TableResolver
from aftercare.session import cached
from aftercare.sources.csv import CHARTEVENTS_TYPES, build_string_schema
from aftercare.sources.lake import Lake, with_integer_ids
from aftercare.sources.versions import compute_version
from aftercare.streaming.feeds import Feed
from aftercare.streaming.live_table import LiveTable


def live_bronze_path(lake: Lake) -> str:
    """Return the sink path for streamed readings. Batch jobs union them with the batch-loaded readings."""
    return lake.streamed_path("chartevents")


def live_vitals(spark: SparkSession, lake: Lake) -> LiveTable:
    return LiveTable(spark, lake.path("live/vitals_24h"), ["hadm_id"])


def pending_readings(spark: SparkSession, lake: Lake) -> LiveTable:
    """Return the table of vital sign readings that can't be aggregated yet because their stay is open or unknown."""
    return LiveTable(spark, lake.path("live/waiting_readings"))


def live_labs(spark: SparkSession, lake: Lake) -> LiveTable:
    return LiveTable(spark, lake.path("live/latest_labs"), ["hadm_id", "lab"])


def live_labels(spark: SparkSession, lake: Lake) -> LiveTable:
    return LiveTable(spark, lake.path("live/readmission_labels"), ["hadm_id"])


def start_bronze_ingest(
    spark: SparkSession, lake: Lake, source: Feed
) -> StreamingQuery:
    """Append each incoming file of bedside readings to Bronze exactly once, with all columns as strings."""
    readings_df = source.read(spark, build_string_schema(list(CHARTEVENTS_TYPES)))
    writer = readings_df.writeStream.format("parquet").options(
        path=live_bronze_path(lake), compression="snappy"
    )
    return source.start(lake, "bronze_ingest", writer)


def start_vitals(spark: SparkSession, lake: Lake, source: Feed) -> StreamingQuery:
    """Update the first-day vital sign aggregates of the lake's stays as bedside readings arrive.

    Readings whose stay is still open or not yet loaded are buffered as pending. They are aggregated by the first
    batch or restart after the completed stay is loaded. While the stays are unchanged, a batch only appends to the
    pending readings and doesn't rescan earlier ones.
    """
    pending_table = pending_readings(spark, lake)
    versions_path = lake.path("live/vitals_24h/_stays.json")

    def get_source_versions(tables: TableResolver) -> list:
        return [
            compute_version(tables.source_files(name))
            for name in ("admissions", "patients")
        ]

    def stays_changed(tables: TableResolver) -> bool:
        return tables.files.read_json(versions_path) != get_source_versions(tables)

    def run_step(tables: TableResolver, events_df: DataFrame | None, step: int) -> None:
        _aggregate_readings(
            tables, events_df, step, retry_waiting=stays_changed(tables)
        )
        tables.files.write_json(versions_path, get_source_versions(tables))

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        if 2 * batch_id > pending_table.last_batch():
            run_step(TableResolver(spark, lake), events_df, 2 * batch_id)

    # Batches use even step numbers. The odd step after each is reserved for a restart that finds new stays.
    startup_tables = TableResolver(spark, lake)
    last_step = pending_table.last_batch()
    if last_step >= 0 and stays_changed(startup_tables):
        run_step(startup_tables, None, last_step | 1)
    return source.start(
        lake,
        "vitals_24h",
        with_integer_ids(source.read(spark)).writeStream.foreachBatch(process_batch),
    )


def _aggregate_readings(
    tables: TableResolver, events_df: DataFrame | None, step: int, retry_waiting: bool
) -> None:
    """Merge new readings into the per-stay aggregates, including pending readings if ``retry_waiting`` is set.

    The final write to the pending readings table commits the step.
    """
    vitals_table = live_vitals(tables.spark, tables.lake)
    pending_table = pending_readings(tables.spark, tables.lake)
    new_df = (
        None
        if events_df is None
        else tables.vital_readings(events_df).select(signals.READING_COLUMNS).dropna()
    )
    retry_df, write_pending = (
        (pending_table.read_before(step), pending_table.replace)
        if retry_waiting
        else (None, pending_table.write)
    )
    in_window = signals.in_window(tables.settings.window_hours)
    with cached(
        union_all(df for df in (new_df, retry_df) if df is not None)
    ) as readings_df:
        filter_by_stay = build_key_filter(readings_df, "hadm_id")
        admissions_df = filter_by_stay(tables.source("admissions"))
        stays_df = admissions.with_patients(
            admissions_df,
            build_key_filter(admissions_df, "subject_id")(tables.source("patients")),
        )
        with cached(
            stays_df.select("hadm_id", "admittime", "dischtime", "age", "duration_days")
        ) as stays_df:
            joined_df = Lookup(stays_df, "hadm_id").join(
                readings_df, "charttime", "left"
            )
            delta_df = signals.summarise_vitals(
                joined_df.filter(
                    admissions.in_cohort(tables.settings.cohort) & in_window
                )
            )
            previous_df = vitals_table.read_before(step, filter_by_stay)
            vitals_table.write(
                (
                    delta_df
                    if previous_df is None
                    else signals.combine_vitals(delta_df.unionByName(previous_df))
                ),
                step,
            )
            pending_df = joined_df.filter("dischtime IS NULL").withColumn(
                "dischtime", col("charttime")
            )
            write_pending(
                pending_df.filter(isnull("admittime") | in_window).select(
                    signals.READING_COLUMNS
                ),
                step,
            )


def start_latest_labs(spark: SparkSession, lake: Lake, source: Feed) -> StreamingQuery:
    """Maintain the latest result of each key lab per admission. An older, late result only updates the count."""
    results_df = TableResolver(spark, lake).lab_results(
        with_integer_ids(source.read(spark))
    )
    writer = signals.latest_labs(results_df).writeStream.outputMode("update")
    return source.start(
        lake, "latest_labs", writer.foreachBatch(live_labs(spark, lake).write)
    )


def start_readmission_labels(
    spark: SparkSession, lake: Lake, source: Feed
) -> StreamingQuery:
    """Update readmission labels as admissions arrive, possibly out of order.

    The label table is the only state. Each batch recomputes the labels of its subjects' stays, then upserts the
    new stays and any existing ones whose next admission has changed.
    """
    labels_table = live_labels(spark, lake)

    def relabel_batch(batch_df: DataFrame, batch_id: int) -> None:
        filter_by_subject = build_key_filter(
            batch_df, "subject_id", spread_by="hadm_id"
        )
        patients_df = build_key_filter(batch_df, "subject_id")(
            lake.read_source(spark, "patients")
        )
        stays_df = admissions.index_stays(batch_df, patients_df, lake.settings.cohort)
        with (
            cached(
                stays_df.select(labels.TIMELINE_COLUMNS).dropDuplicates(["hadm_id"])
            ) as new_df,
            cached(
                labels.get_stays_to_relabel(
                    new_df, labels_table.read_before(batch_id, filter_by_subject)
                )
            ) as affected_df,
        ):
            labels_table.write(
                labels.get_changed_readmission_labels(affected_df), batch_id
            )

    writer = with_integer_ids(source.read(spark)).writeStream.foreachBatch(
        relabel_batch
    )
    return source.start(lake, "readmission_labels", writer)
