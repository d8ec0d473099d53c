"""Referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from aftercare.functions.sql import quoted
from aftercare.operators.frames import union_all
from aftercare.operators.lookup import Lookup
from aftercare.session import create_local_df


class ForeignKey(NamedTuple):
    """A column that references a unique column of the same name in a parent table."""

    table_name: str
    column_name: str
    parent_table: str

    def names(self) -> list[Column]:
        return [lit(value).alias(name) for name, value in self._asdict().items()]


_ADMISSION_CHILD_TABLES = (
    "diagnoses_icd",
    "chartevents",
    "labevents",
    "discharge_notes",
)
_UNIT_STAY_CHILD_TABLES = ("eicu_vitalperiodic", "eicu_diagnosis", "eicu_medication")
FOREIGN_KEYS = (
    *(
        ForeignKey(table, "subject_id", "patients")
        for table in ("admissions", *_ADMISSION_CHILD_TABLES)
    ),
    *(ForeignKey(table, "hadm_id", "admissions") for table in _ADMISSION_CHILD_TABLES),
    *(ForeignKey(table, "itemid", "d_items") for table in ("chartevents", "labevents")),
    *(
        ForeignKey(table, "patientunitstayid", "eicu_patient")
        for table in _UNIT_STAY_CHILD_TABLES
    ),
)

TableReader = Callable[[str], DataFrame]


def audit_foreign_keys(read_table: TableReader) -> DataFrame:
    """Return ``row_count``, ``conflict_rows`` and ``has_parent`` per foreign key and ``key`` value in either table.

    Rows are counted with map-side aggregation and never joined, so key skew is not a problem.
    """

    def select_keys(fk: ForeignKey, is_parent: bool) -> DataFrame:
        subject = (
            col("subject_id") if fk.column_name == "hadm_id" else lit(None).cast("long")
        )
        return read_table(fk.parent_table if is_parent else fk.table_name).select(
            lit(FOREIGN_KEYS.index(fk)).alias("link"),
            col(fk.column_name).alias("key"),
            subject.alias("subject"),
            lit(is_parent).alias("is_parent"),
        )

    all_keys = union_all(
        select_keys(fk, is_parent) for fk in FOREIGN_KEYS for is_parent in (False, True)
    )
    by_subject = all_keys.groupBy("link", "key", "subject").agg(
        F.expr("count_if(NOT is_parent) AS row_count"),
        F.expr("any(is_parent) AS is_owner"),
    )
    return by_subject.groupBy("link", "key").agg(
        F.sum("row_count").alias("row_count"),
        F.expr(
            "IF(any(is_owner), sum(IF(is_owner OR subject IS NULL, 0, row_count)), 0) AS conflict_rows"
        ),
        F.expr("any(is_owner) AS has_parent"),
    )


def summarise_foreign_keys(key_audit: DataFrame) -> DataFrame:
    """Summarise :func:`audit_foreign_keys` per foreign key: row counts by status, orphan keys and unused parents."""
    is_orphan = "key IS NOT NULL AND NOT has_parent"
    count_exprs = {
        "row_count": "sum(row_count)",
        "null_rows": "sum(row_count) FILTER (WHERE key IS NULL)",
        "orphan_rows": f"sum(row_count) FILTER (WHERE {is_orphan})",
        "conflict_rows": "sum(conflict_rows) FILTER (WHERE key IS NOT NULL)",
        "matched_rows": "sum(row_count - conflict_rows) FILTER (WHERE key IS NOT NULL AND has_parent)",
        "orphan_keys": f"count_if({is_orphan})",
        "unused_parents": "count_if(row_count = 0)",
    }
    totals = key_audit.groupBy("link").agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )
    schema = "link int, " + ", ".join(f"{name} string" for name in ForeignKey._fields)
    fk_df = create_local_df(
        key_audit.sparkSession,
        [(index, *fk) for index, fk in enumerate(FOREIGN_KEYS)],
        schema,
    )
    return fk_df.join(totals, "link", "left").drop("link").fillna(0)


def find_foreign_key_violations(
    read_table: TableReader, key_audit: DataFrame
) -> DataFrame:
    """Return each orphan or conflicting row as JSON, once per foreign key it violates, with the ``reason``."""
    invalid_keys = key_audit.filter(
        "key IS NOT NULL AND (NOT has_parent OR conflict_rows > 0)"
    )
    admission_subjects = read_table("admissions").selectExpr(
        "hadm_id AS key", "subject_id AS _owner", "true AS has_parent"
    )

    def find_violations(fk: ForeignKey) -> DataFrame:
        child_df = read_table(fk.table_name)
        fk_values = invalid_keys.filter(col("link") == FOREIGN_KEYS.index(fk))
        lookup_df = fk_values.join(
            admission_subjects, ["key", "has_parent"], "left"
        ).select(col("key").alias(fk.column_name), "_owner")
        record = struct(*map(quoted, child_df.columns))
        candidates = Lookup(lookup_df, fk.column_name, fk_values).join(
            child_df.withColumn("_hash", F.hash(record)), "_hash"
        )
        reason = F.expr("CASE WHEN _owner IS NULL THEN 'orphan' END")
        if fk.column_name == "hadm_id":
            reason = coalesce(
                reason, F.expr("CASE WHEN subject_id <> _owner THEN 'conflict' END")
            )
        return candidates.select(
            *fk.names(), reason.alias("reason"), to_json(record).alias("record")
        ).dropna()

    return union_all(map(find_violations, FOREIGN_KEYS))
