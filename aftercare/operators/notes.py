"""Tokenization of discharge notes and filtering by leakage policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    explode,
    expr,
    when,
    zeroifnull,
)

from aftercare.functions.parsing import as_time
from aftercare.functions.text import tokenize_note
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.operators.lookup import Lookup
from aftercare.operators.ordered import with_running_totals

# Note filter predicate for each leakage policy. Only the first two are safe for a model that scores at discharge.
ELIGIBILITY_POLICIES = {
    "none": "false",
    "at_discharge": "NOT retrospective_only",
    "retrospective": "true",
}


def tokenize_notes(notes: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each note with its ordered tokens and token count, which is 0 for a note without text."""
    return with_columns_no_pushdown(
        notes, tokens=tokenize_note("text", stop_words)
    ).select(
        "note_id",
        "subject_id",
        "hadm_id",
        as_time("charttime").alias("charttime"),
        "tokens",
        zeroifnull(array_size("tokens")).alias("token_count"),
    )


def drop_empty_notes(tokenized_notes: DataFrame) -> DataFrame:
    return tokenized_notes.filter("token_count > 0")


def compute_token_distribution(tokenized_notes: DataFrame) -> DataFrame:
    """Compute the number and cumulative share of notes by token count."""
    length_counts = tokenized_notes.groupBy("token_count").agg(
        count("*").alias("note_count")
    )
    return with_running_totals(
        length_counts, [], ["token_count"], ["note_count"]
    ).selectExpr(
        "token_count",
        "note_count",
        "(note_count_before + note_count) / note_count_total AS cumulative_share",
    )


def select_eligible_notes(
    notes: DataFrame, stays: Lookup, policies: Sequence[str], raw_notes: DataFrame
) -> DataFrame:
    """Return one row per policy and eligible note, joined to its stay's ``index_time`` and ``split``.

    ``notes`` is derived from ``raw_notes`` and has a typed ``charttime``. An undated note can't be shown to precede
    discharge, so it is marked ``retrospective_only``, like a post-discharge note.
    """
    joined = stays.join(notes, "note_id", keys_from=raw_notes).withColumn(
        "retrospective_only", expr("charttime IS NULL OR charttime > index_time")
    )
    matching_policies = array(
        *(when(expr(ELIGIBILITY_POLICIES[policy]), policy) for policy in policies)
    )
    return joined.withColumn("policy", explode(matching_policies)).filter(
        "policy IS NOT NULL"
    )
