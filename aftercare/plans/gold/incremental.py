"""Incrementally refresh the stored Gold table and its stored upstream tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from aftercare.operators import admissions, diagnoses, gold, refresh
from aftercare.operators.frames import union_all
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.session import run_in_parallel
from aftercare.sources import catalog
from aftercare.sources.catalog import Table
from aftercare.sources.lake import Lake, with_integer_ids
from aftercare.sources.parquet import (
    finish_pending_merge,
    materialise,
    upsert_rows,
    read_table,
)
from aftercare.sources.versions import Version, get_files_added_since

# Tables upstream of Gold that have one row per stay.
_UPSTREAM_TABLES = (
    catalog.SILVER_ADMISSIONS,
    catalog.ADMISSION_INDEX,
    catalog.SILVER_VITALS,
    catalog.SILVER_LABS,
)


def refresh_gold(
    spark: SparkSession, lake: Lake, since: datetime | None = None
) -> DataFrame:
    """Merge new Bronze data into the stored Gold table, rewriting only the year partitions with a changed stay.

    By default, new data is read from the files added since Gold was last written; a fully reloaded table counts as
    entirely new. With ``since`` (UTC), it is instead the discharges, results and deaths that are undated or dated
    on or after that time. Labels are recomputed for the affected subjects, and features only for stays with new rows.
    Silver and the index are also updated, provided they were built from the same source versions as Gold.

    Returns the full Gold table with each stay's ``change``: ``inserted``, ``relabelled`` or ``same_events``.
    The refresh is idempotent and safe to rerun after an interruption.
    """
    with Job("gold_incremental_refresh", spark, lake) as job:
        for table in (*_UPSTREAM_TABLES, catalog.GOLD):
            finish_pending_merge(spark, lake.path(table.location))
        source_versions = job.versions_behind(catalog.GOLD)
        path = lake.path(catalog.GOLD.location)
        if source_versions is None:
            raise ValueError(
                f"{path} holds no Gold table built with these settings; run gold_dataset instead"
            )
        changed_keys = (
            refresh.get_changed_keys_since(job.source, since)
            if since
            else _get_changed_keys_from_new_files(job, source_versions)
        )
        scope = _RefreshScope(job, changed_keys)

        for upstream_table in _UPSTREAM_TABLES:
            upstream_versions = job.versions_behind(upstream_table)
            if (
                upstream_versions is not None
                and upstream_versions.items() <= source_versions.items()
            ):
                scope.merge_into(upstream_table)
        changes = materialise(
            refresh.get_changed_rows(scope.gold_rows(), job.stored(catalog.GOLD))
        )
        upsert_rows(
            changes.drop("change"),
            path,
            "hadm_id",
            catalog.GOLD.partition_by,
            scope.gone,
        )
        job.note_origin(catalog.GOLD)

        counts = dict(changes.groupBy("change").count().collect())
        job.record.output_path, job.record.row_count = path, sum(counts.values())
        job.report(
            changes=counts,
            revised_stays=scope.stays.count(),
            removed_stays=scope.gone.count(),
        )
        merged = gold.pack_feature_columns(read_table(spark, path))
        return merged.join(
            changes.select("hadm_id", "change"), "hadm_id", "left"
        ).selectExpr(*merged.columns, "nvl(change, 'same_events') AS change")


def _get_changed_keys_from_new_files(
    tables: TableResolver, source_versions: Mapping[str, Version]
) -> refresh.ChangedKeys:
    def get_changed_ids(name: str, column: str) -> DataFrame:
        new_files = get_files_added_since(
            source_versions[name], tables.source_files(name)
        )
        all_admissions = tables.source("admissions")
        if new_files == []:
            return all_admissions.select(column).limit(0)
        if new_files is None or name == "d_items":
            return all_admissions.select(column)
        return with_integer_ids(
            tables.spark.read.parquet(*(file.path for file in new_files))
        ).select(column)

    subject_tables = ("admissions", "patients")
    stay_ids = union_all(
        get_changed_ids(name, "hadm_id")
        for name in source_versions
        if name not in subject_tables
    )
    return refresh.ChangedKeys(
        stay_ids,
        union_all(get_changed_ids(name, "subject_id") for name in subject_tables),
    )


class _RefreshScope:
    """The current ``stays`` of all subjects affected by the changed keys, and the stored stays to delete (``gone``)."""

    def __init__(
        self, tables: TableResolver, changed_keys: refresh.ChangedKeys
    ) -> None:
        settings = tables.settings
        stored = tables.stored(catalog.GOLD)
        raw = tables.source("admissions")
        affected = materialise(refresh.get_affected_admissions(raw, changed_keys))
        stays = admissions.index_stays(
            affected, tables.source("patients"), settings.cohort
        )
        join_keys = ["hadm_id", "admittime", "dischtime"]
        stored_features = stored.selectExpr(
            *join_keys, *gold.CLINICAL_FEATURES, "true AS is_stored"
        )
        self.stays = materialise(
            tables.with_labels(stays, affected).join(stored_features, join_keys, "left")
        )
        retained_ids = union_all(
            [
                raw.join(affected, "hadm_id", "left_anti")[["hadm_id"]],
                self.stays[["hadm_id"]],
            ]
        )
        deleted_ids = stored.select("hadm_id").join(
            retained_ids, "hadm_id", "left_anti"
        )

        is_up_to_date = expr("is_stored IS NOT NULL AND NOT has_new_rows")
        self._tables, self._up_to_date = tables, self.stays.filter(is_up_to_date)
        self._outdated = self.stays.filter(~is_up_to_date).drop(*gold.CLINICAL_FEATURES)
        self._windows = windows = admissions.stay_windows(self._outdated)
        chart_events, lab_events = (
            windows.thin_out(tables.source(name))
            for name in ("chartevents", "labevents")
        )
        vitals = tables.vitals_of(windows, settings.window_hours, chart_events)
        labs = tables.labs_of(windows, settings.window_hours, lab_events)
        self.gone, vitals, labs = run_in_parallel(
            tables.spark, materialise, [deleted_ids, vitals, labs]
        )
        self._features = {catalog.SILVER_VITALS: vitals, catalog.SILVER_LABS: labs}

    def gold_rows(self) -> DataFrame:
        icd_codes = self._windows.join(
            self._tables.source("diagnoses_icd"), "icd_code", "left_semi"
        )
        diagnosis_features = diagnoses.diagnosis_features(
            diagnoses.clean_diagnoses(icd_codes)
        )
        recomputed = gold.with_features(
            self._outdated, *self._features.values(), diagnosis_features
        )
        return gold.select_gold_columns(union_all([self._up_to_date, recomputed]))

    def merge_into(self, target: Table) -> None:
        stored = self._tables.stored(target)
        deleted_ids = self.gone
        updates = self._features.get(target, self.stays).select(stored.columns)
        if target in self._features:
            deleted_ids = deleted_ids.union(
                self._outdated.select("hadm_id").join(updates, "hadm_id", "left_anti")
            )
        changes = updates.subtract(
            stored.join(updates, "hadm_id", "left_semi").select(stored.columns)
        )
        upsert_rows(
            changes,
            self._tables.lake.path(target.location),
            "hadm_id",
            target.partition_by,
            deleted_ids,
        )
        self._tables.note_origin(target)
