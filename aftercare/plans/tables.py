"""Resolve the lake's named tables and define how each is derived from its upstream layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from aftercare.models.documents import from_document, to_document
from aftercare.operators import (
    admissions,
    diagnoses,
    eicu,
    gold,
    labels,
    notes,
    signals,
)
from aftercare.operators.frames import repartition_small_scan
from aftercare.operators.lookup import Lookup
from aftercare.session import configure
from aftercare.sources import catalog
from aftercare.sources.catalog import Table
from aftercare.sources.files import DataFile, Files
from aftercare.sources.lake import Source, open_lake
from aftercare.sources.parquet import materialise, read_table
from aftercare.sources.versions import Version, compute_version

log = logging.getLogger(__name__)

Model = TypeVar("Model")

_LINEAGE_FILE = "_origin.json"

# Settings that affect model training.
_MODEL_SETTINGS = (*catalog.GOLD_WITH_NOTES.settings, "boosting", "cox_penalizer")


class TableResolver:
    """Read tables from storage when available, or derive them as part of the caller's query plan.

    Every job and report can therefore run standalone from Bronze, and gets cheaper as more layers are stored.
    A stored table is ignored if its sources or settings have changed, and a saved model if its settings have.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        configure(spark)
        self.spark = spark
        self.lake = open_lake(spark, source)
        self.settings = self.lake.settings
        self.files = Files(spark)
        self._inputs: dict[str, DataFrame] = {}
        self._source_files: dict[str, list[DataFile]] = {}
        self._keeps_cohort = False

    @property
    def input_paths(self) -> list[str]:
        return list(self._inputs)

    def read(self, path: str, reader: Callable[[], DataFrame]) -> DataFrame:
        """Return the memoised DataFrame for ``path`` and track the path as an input."""
        if path not in self._inputs:
            self._inputs[path] = reader()
        return self._inputs[path]

    def source(self, name: str) -> DataFrame:
        # List files before reading, so one that arrives in between is later treated as new, not already processed.
        self.source_files(name)
        return self.read(
            self.lake.source_path(name), lambda: self.lake.read_source(self.spark, name)
        )

    def source_files(self, name: str) -> list[DataFile]:
        if name not in self._source_files:
            self._source_files[name] = self.lake.source_files(self.spark, name)
        return self._source_files[name]

    def note_origin(self, table: Table) -> None:
        """Write the lineage of ``table``: this job's source versions and settings fingerprint."""
        if table.sources or table.settings:
            lineage = {
                "settings": self.settings.fingerprint(table.settings),
                "sources": self._versions(table),
            }
            self.files.write_json(
                self.lake.path(f"{table.location}/{_LINEAGE_FILE}"), lineage
            )

    def versions_behind(self, table: Table) -> dict[str, Version] | None:
        """Return the source versions ``table`` was built from, or None if lineage is missing or settings differ."""
        lineage = self.files.read_json(
            self.lake.path(f"{table.location}/{_LINEAGE_FILE}")
        )
        return (
            lineage["sources"]
            if lineage
            and lineage["settings"] == self.settings.fingerprint(table.settings)
            else None
        )

    def _versions(self, table: Table) -> dict[str, Version]:
        return {
            name: compute_version(self.source_files(name)) for name in table.sources
        }

    def is_stored(self, table: Table) -> bool:
        """Return whether ``table`` is fully written and up to date with the current sources and settings."""
        if not self.files.is_complete(self.lake.path(table.location)):
            return False
        is_current = self.versions_behind(table) == self._versions(table)
        if not is_current:
            log.warning(
                "%s is out of date and is derived again; write or refresh it to save that work",
                table.location,
            )
        return is_current

    def stored(self, table: Table) -> DataFrame:
        path = self.lake.path(table.location)
        return self.read(path, lambda: read_table(self.spark, path))

    def stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.stored(table) if self.is_stored(table) else derive()

    def save_model(self, name: str, model: object) -> None:
        """Save a model with everything needed for scoring. None is also written, to overwrite any stale model."""
        document = model and to_document(model) | {
            "learned_with": self.settings.fingerprint(_MODEL_SETTINGS)
        }
        self.files.write_json(self.lake.model_path(name), document)

    def load_model(self, name: str, model_class: type[Model]) -> Model | None:
        """Load a saved model if it was trained with the current settings. New data alone does not invalidate it."""
        document = self.files.read_json(self.lake.model_path(name))
        if document and document.pop("learned_with", None) != self.settings.fingerprint(
            _MODEL_SETTINGS
        ):
            log.warning(
                "The saved model %s was learned with other settings and is not used",
                name,
            )
            return None
        return from_document(model_class, document)

    def keep_cohort(self) -> None:
        """Mark the cohort to be materialised if it has to be derived, for jobs that reuse it."""
        self._keeps_cohort = True

    @cached_property
    def derived_stays(self) -> DataFrame:
        """The cohort derived from Bronze, with the columns of both the Silver table and the admission index."""
        stays = admissions.index_stays(
            self.source("admissions"), self.source("patients"), self.settings.cohort
        )
        return materialise(stays) if self._keeps_cohort else stays

    @cached_property
    def silver_admissions(self) -> DataFrame:
        return self.stored_or(catalog.SILVER_ADMISSIONS, lambda: self.derived_stays)

    @cached_property
    def index(self) -> DataFrame:
        return self.stored_or(catalog.ADMISSION_INDEX, lambda: self.derived_stays)

    @cached_property
    def windows(self) -> Lookup:
        """A lookup of each stay's time window and split, for joining to events."""
        stays = admissions.at_discharge(self.silver_admissions, self.settings.cohort)
        return admissions.stay_windows(stays, self._to_count(catalog.SILVER_ADMISSIONS))

    def _to_count(self, stays_table: Table) -> DataFrame:
        """Return a cheap-to-scan DataFrame that includes every stay in ``stays_table``, for size estimation."""
        return self.stored_or(
            stays_table,
            lambda: (
                self.derived_stays if self._keeps_cohort else self.source("admissions")
            ),
        )

    @cached_property
    def stays(self) -> DataFrame:
        """The index with each admission's categories, ward and in-hospital death flag."""
        return self.with_context(self.index)

    @cached_property
    def labelled_stays(self) -> DataFrame:
        """:attr:`stays` with readmission and mortality labels."""
        if self.settings.readmission_rule == "next_stay":
            sizing_df = self._to_count(catalog.ADMISSION_INDEX)
            return self.with_context(
                labels.with_mortality(labels.with_readmission(self.index, sizing_df))
            )
        return self.with_context(
            self.with_labels(self.index, self.source("admissions"))
        )

    def with_context(self, stays: DataFrame) -> DataFrame:
        """Left-join any admission context columns (categories, ward, in-hospital death flag) missing from ``stays``."""
        existing_columns = stays.columns
        missing_columns = [
            name for name in admissions.CONTEXT_COLUMNS if name not in existing_columns
        ]
        if not missing_columns:
            return stays
        context = admissions.with_typed_context(self.source("admissions"))
        return stays.join(
            context.select("hadm_id", *missing_columns), "hadm_id", "left"
        )

    def with_labels(self, stays: DataFrame, raw_admissions: DataFrame) -> DataFrame:
        """Add readmission and mortality labels to the index ``stays``, given all admissions of their subjects."""
        with_readmission = labels.READMISSION_RULES[self.settings.readmission_rule]
        return labels.with_mortality(with_readmission(stays, raw_admissions))

    @cached_property
    def signal_items(self) -> signals.SignalItems:
        return signals.SignalItems(self.source("d_items"), self.settings.item_signals)

    def vital_readings(
        self,
        events: DataFrame | None = None,
        signs: Sequence[str] = signals.VITAL_SIGNS,
    ) -> DataFrame:
        """Extract readings of the vital ``signs`` from ``events``, which defaults to ``chartevents``."""
        events = self.source("chartevents") if events is None else events
        return signals.parse_readings(
            self.signal_items.select(events, signs), self.settings.vital_limits
        )

    def latest_vitals(self, stay_windows: Lookup, signs: Sequence[str]) -> DataFrame:
        """Return the latest value of each of the vital ``signs`` within each stay."""
        readings = signals.filter_to_stay_window(
            self.vital_readings(signs=signs),
            stay_windows,
            None,
            self.source("chartevents"),
        )
        return signals.get_latest_values(readings, signs)

    def lab_results(self, events: DataFrame | None = None) -> DataFrame:
        """Extract the key lab results from ``events``, which defaults to ``labevents``."""
        events = self.source("labevents") if events is None else events
        return signals.parse_readings(self.signal_items.select(events, signals.LABS))

    def vitals_within(
        self, stay_windows: Lookup, hours: int | None, events: DataFrame | None = None
    ) -> DataFrame:
        return signals.filter_to_stay_window(
            self.vital_readings(events), stay_windows, hours, self.source("chartevents")
        )

    def vitals_of(
        self, stay_windows: Lookup, hours: int | None, events: DataFrame | None = None
    ) -> DataFrame:
        return signals.summarise_vitals(self.vitals_within(stay_windows, hours, events))

    def labs_of(
        self, stay_windows: Lookup, hours: int | None, events: DataFrame | None = None
    ) -> DataFrame:
        labs_in_window = signals.filter_to_stay_window(
            self.lab_results(events), stay_windows, hours, self.source("labevents")
        )
        return signals.summarise_labs(labs_in_window)

    @cached_property
    def vitals(self) -> DataFrame:
        hours = self.settings.window_hours
        return self.stored_or(
            catalog.SILVER_VITALS, lambda: self.vitals_of(self.windows, hours)
        )

    @cached_property
    def labs(self) -> DataFrame:
        hours = self.settings.window_hours
        return self.stored_or(
            catalog.SILVER_LABS, lambda: self.labs_of(self.windows, hours)
        )

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.stored_or(
            catalog.SILVER_DIAGNOSES,
            lambda: diagnoses.clean_diagnoses(self.source("diagnoses_icd")),
        )

    @cached_property
    def unit_stays(self) -> DataFrame:
        """The eICU unit stays with their vital signs."""
        stays = eicu.unit_stays(self.source("eicu_patient"))
        periodic_vitals = self.source("eicu_vitalperiodic")
        return eicu.with_vitals(
            stays,
            periodic_vitals,
            self.settings.vital_limits,
            self.settings.window_hours,
        )

    @cached_property
    def tokenized_notes(self) -> DataFrame:
        raw_notes = repartition_small_scan(self.source("discharge_notes"), "note_id")
        return notes.tokenize_notes(raw_notes, self.settings.notes.stop_words)

    @cached_property
    def clean_notes(self) -> DataFrame:
        return self.stored_or(
            catalog.SILVER_NOTES, lambda: notes.drop_empty_notes(self.tokenized_notes)
        )

    def stays_with_features(self, vitals: DataFrame, labs: DataFrame) -> DataFrame:
        return gold.with_features(
            self.labelled_stays,
            vitals,
            labs,
            diagnoses.diagnosis_features(self.diagnoses),
        )

    def derive_gold(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        self.keep_cohort()
        return gold.select_gold_columns(
            self.stays_with_features(self.vitals, self.labs), extra_columns
        )

    def derive_whole_stay_gold(self) -> DataFrame:
        self.keep_cohort()
        vitals = self.vitals_of(self.windows, hours=None)
        labs = self.labs_of(self.windows, hours=None)
        return gold.select_gold_columns(self.stays_with_features(vitals, labs))

    @cached_property
    def gold_for_one_pass(self) -> DataFrame:
        """The Gold table, read from storage or derived as part of the caller's query plan."""
        return self.stored_or(catalog.GOLD, self.derive_gold)

    @cached_property
    def gold(self) -> DataFrame:
        """The Gold table for callers that scan it repeatedly. It is materialised once if not already stored."""
        return self.stored_or(
            catalog.GOLD, lambda: self.gold_in_context.drop(*gold.AUXILIARY_COLUMNS)
        )

    @cached_property
    def gold_in_context(self) -> DataFrame:
        """:attr:`gold` with each stay's ward and in-hospital death flag."""
        if self.is_stored(catalog.GOLD):
            return self.with_context(self.stored(catalog.GOLD))
        return materialise(self.derive_gold(gold.AUXILIARY_COLUMNS))
