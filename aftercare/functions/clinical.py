"""Clinical code mappings and derived columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, unix_seconds, when

from aftercare.functions.parsing import as_label
from aftercare.settings import Cohort, RiskThresholds

SECONDS_PER_DAY = 86_400

# First and last three-character category of each ICD-10 chapter, in chapter order.
ICD10_CHAPTERS = (
    "A00-B99 C00-D49 D50-D89 E00-E89 F00-F99 G00-G99 H00-H59 H60-H95 I00-I99 J00-J99 K00-K95 "
    "L00-L99 M00-M99 N00-N99 O00-O9Z P00-P96 Q00-Q99 R00-R99 S00-T88 V00-Y99 Z00-Z99"
).split()


def icd10_chapter(prefix_col: str) -> Column:
    """Map a three-character ICD-10 category to its 1-based chapter number, or null if no chapter matches."""
    branches = []
    for chapter, code_range in enumerate(ICD10_CHAPTERS, start=1):
        first, last = code_range.split("-")
        branches.append(
            f"WHEN {prefix_col} <= '{last}' AND {prefix_col} >= '{first}' THEN {chapter}"
        )
    return expr(
        f"CASE WHEN length({prefix_col}) <> 3 THEN NULL {' '.join(branches)} END"
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return (unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_DAY


def temporal_split(year_col: str, cohort: Cohort) -> Column:
    """Assign ``train``, ``val`` or ``test`` by year, so models are always evaluated on later stays."""
    return (
        when(col(year_col) <= cohort.last_train_year, "train")
        .when(col(year_col) <= cohort.last_val_year, "val")
        .otherwise("test")
    )


def label_or_unknown(name: str) -> Column:
    """Normalise a label for use as a grouping key, filling missing values with ``UNKNOWN``."""
    return coalesce(as_label(name), lit("UNKNOWN"))


def risk_level(
    risk: Column,
    cutoffs: RiskThresholds,
    names: tuple[str, str, str] = ("low", "medium", "high"),
) -> Column:
    """Bucket a risk score into a named level, preserving nulls."""
    low, medium, high = names
    return (
        when(risk < cutoffs.medium, low)
        .when(risk < cutoffs.high, medium)
        .when(risk >= cutoffs.high, high)
    )
