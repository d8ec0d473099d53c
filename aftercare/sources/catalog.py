"""Central table catalog: each table's path relative to the lake's base path, and its storage layout."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import chain
from operator import attrgetter

HOSPITAL = "mimic_iv"
ICU_NETWORK = "eicu"
NOTES = "mimic_iv_note"
DATASETS = (HOSPITAL, ICU_NETWORK, NOTES)


@dataclass(frozen=True)
class Export:
    """A source table: its raw CSV (a file or directory) and its Bronze copy with all columns as strings."""

    name: str
    dataset: str
    raw_folder: str
    file_stem: str
    multiline: bool = False

    @property
    def raw_location(self) -> str:
        return f"raw_data/{self.raw_folder}/{self.file_stem}.csv"

    @property
    def bronze_location(self) -> str:
        return f"bronze/{self.dataset}/{self.file_stem}"


# Source files of the MIMIC-IV, eICU and MIMIC-IV-Note exports.
EXPORTS = {
    export.name: export
    for export in (
        Export("admissions", HOSPITAL, "mimic/hosp", "admissions"),
        Export("patients", HOSPITAL, "mimic/hosp", "patients"),
        Export("diagnoses_icd", HOSPITAL, "mimic/hosp", "diagnoses_icd"),
        Export("labevents", HOSPITAL, "mimic/hosp", "labevents"),
        Export("d_items", HOSPITAL, "mimic/icu", "d_items"),
        Export("chartevents", HOSPITAL, "mimic/icu", "chartevents"),
        Export("eicu_patient", ICU_NETWORK, "eICU", "patient"),
        Export("eicu_vitalperiodic", ICU_NETWORK, "eICU", "vitalPeriodic"),
        Export("eicu_diagnosis", ICU_NETWORK, "eICU", "diagnosis"),
        Export("eicu_medication", ICU_NETWORK, "eICU", "medication"),
        Export("discharge_notes", NOTES, "mimic/note", "discharge", multiline=True),
    )
}


def select_exports(
    datasets: Collection[str] = (),
    tables: Collection[str] = (),
    skip_notes: bool = False,
) -> list[Export]:
    """Return the exports matching all filters. Empty filters are ignored; tables match by name or file stem."""
    return [
        export
        for export in EXPORTS.values()
        if (not datasets or export.dataset in datasets)
        and (not tables or export.name in tables or export.file_stem in tables)
        and not (skip_notes and export.dataset == NOTES)
    ]


@dataclass(frozen=True)
class Table:
    """A Parquet table written by a job.

    Tables with many partitions are ``rebalanced`` before writing, so small partitions get one file instead of one
    per task while large ones are still written in parallel. With few partitions this isn't worth the shuffle.

    Tables read by downstream jobs declare the ``sources`` and ``settings`` they depend on. A change to any of
    them invalidates the stored table.
    """

    location: str
    partition_by: tuple[str, ...] = ()
    rebalanced: bool = False
    sources: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()

    def built_on(self, *tables: Table) -> Table:
        """Return a copy of this table that also inherits the dependencies of the upstream ``tables``."""
        sources, settings = (
            {*chain(*map(attrgetter(attr), (self, *tables)))}
            for attr in ("sources", "settings")
        )
        return replace(
            self, sources=tuple(sorted(sources)), settings=tuple(sorted(settings))
        )


# Scoring requests are exported as JSON Lines instead of CSV.
SCORE_REQUESTS = "score_requests"
RAW_REQUESTS_LOCATION = "raw_data/scoring/requests.jsonl"
BRONZE_REQUESTS = Table("bronze/scoring/score_requests")

TYPED_CHARTEVENTS = Table("typed/mimic_iv/chartevents")

SILVER_ADMISSIONS = Table(
    "silver/admissions",
    ("admityear",),
    rebalanced=True,
    sources=("admissions", "patients"),
    settings=("cohort",),
)
SILVER_VITALS = Table(
    "silver/chartevents_agg",
    ("admityear",),
    rebalanced=True,
    sources=("chartevents", "d_items"),
    settings=("window_hours", "item_signals", "vital_limits"),
).built_on(SILVER_ADMISSIONS)
SILVER_LABS = Table(
    "silver/labs_agg",
    sources=("labevents", "d_items"),
    settings=("window_hours", "item_signals"),
).built_on(SILVER_ADMISSIONS)
SILVER_DIAGNOSES = Table("silver/diagnoses", sources=("diagnoses_icd",))
SILVER_EICU = Table("silver/eicu_harmonized", ("hospitalid",), rebalanced=True)
SILVER_NOTES = Table(
    "silver/notes_clean", sources=("discharge_notes",), settings=("notes",)
)
WORD_VECTORS = Table("silver/word_vectors", settings=("notes", "seed"))
NOTE_EMBEDDINGS = Table("silver/note_embeddings")

ADMISSION_INDEX = Table("gold/admission_index").built_on(SILVER_ADMISSIONS)
# Each split is partitioned by year so that a refresh only rewrites the affected years.
GOLD = Table(
    "gold/analytical_dataset", ("split", "admityear"), settings=("readmission_rule",)
).built_on(SILVER_VITALS, SILVER_LABS, SILVER_DIAGNOSES)
GOLD_WHOLE_STAY = Table("gold/analytical_dataset_whole_stay", ("split",)).built_on(GOLD)
GOLD_WITH_NOTES = Table("gold/analytical_dataset_with_notes", ("split",)).built_on(
    GOLD, SILVER_NOTES, WORD_VECTORS
)
GOLD_WITH_EXTERNAL = Table("gold/analytical_dataset_with_external", ("split",))

TRAIN_MEDIANS = Table("models/train_medians")
TRAIN_WORD_VECTORS = Table("models/train_word_vectors")

RISK_SCORES = Table("scores/discharge_risk")
DAILY_CURVES = Table("scores/daily_curves")
WHAT_IF = Table("scores/what_if")
QUARANTINE = Table("scores/quarantine")

FOREIGN_KEY_VIOLATIONS = Table("reports/broken_links")
FEATURE_PROFILE = Table("reports/gold_feature_profile")
