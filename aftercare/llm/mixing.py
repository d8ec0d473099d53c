"""Weighted mixing of data sources using only native DataFrame operations.

Each document gets a hash-based sampling key. Within a source, documents are range-sorted by key, and distributed
prefix sums of their sizes locate the cutoff for the source's word budget. A source smaller than its budget is included
for one or more full epochs plus a partial one. The resulting sampling plan has one row per source and is applied
without shuffling any text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare.llm.corpus import (
    NON_SPACE,
    SPACE,
    pack_row,
    repartition_small_input,
    text_or_empty,
    unpack_row,
    split_words,
)
from aftercare.llm.staging import join_summary, materialize
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.operators.ordered import with_running_totals


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. All sizes are word counts."""

    # Weights by source name (unlisted sources get 0), or a sequence cycled over sources in code-point order, null last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Output size as a multiple of the corpus size.
    scale: float = 1.0
    # Maximum passes over a source. Any shortfall is redistributed among the other sources by weight.
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a scale that aren't negative, and at least one epoch"
            )


def allocate_word_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's word allocation: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``.

    ``target`` is the source's budget, and ``taken`` sums to its rounded value within each source. Results are
    deterministic regardless of partitioning. Null is treated as its own source, null or blank text has size 0, and
    null ids are preserved. Duplicate rows share a sampling key and get the same allocation, so a cutoff that falls on
    them may undershoot by less than one word per row. Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = materialize(
        repartition_small_input(docs).select(
            "doc_id", _word_count().alias("size"), *_sampling_keys(config)
        )
    )
    allocations = _apply_sampling_plan(
        _build_sampling_plan(doc_sizes, config), doc_sizes
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix defined by :func:`allocate_word_budget`, emitting each row once per epoch that samples it.

    The document at a budget cutoff is truncated, and its ``n_chars`` is updated. Rows without words are dropped.
    All columns are preserved, regardless of name.
    """
    rows = repartition_small_input(docs).select(
        pack_row(docs), "text", *_sampling_keys(config)
    )
    plan = _build_sampling_plan(
        materialize(rows.select(_word_count().alias("size"), "origin", "draw")), config
    )
    sampled = _apply_sampling_plan(
        plan, with_columns_no_pushdown(rows, size=_word_count()).drop("text")
    ).filter("taken > 0")
    epoch_rows = sampled.withColumn(
        "left", explode(sequence("taken", lit(1), -col("size")))
    )
    word_segments = split("row.text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = array_join(F.slice(word_segments, 1, col("left").cast("int")), "")
    return unpack_row(epoch_rows, when(col("left") < col("size"), truncated_text))


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long")


def _sampling_keys(config: MixConfig) -> list[Column]:
    # Structs with null fields compare equal, so wrapping the source makes the join key null-safe.
    return [
        struct("source").alias("origin"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full epoch count, the cutoff key of its partial epoch, and the words taken at that key."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    budgets = _with_targets(sources, config).withColumn("rest", budget % epoch_size)
    budgets = materialize(
        budgets.withColumn(
            "epochs", F.round((budget - col("rest")) / epoch_size).cast("long")
        )
    )

    key_totals = doc_sizes.groupBy("origin", "draw").agg(
        F.sum("size").alias("words"), count("*").alias("copies")
    )
    running_totals = with_running_totals(key_totals, ["origin"], ["draw"], ["words"])
    running_totals = join_summary(
        running_totals, budgets.select("origin", "rest", "n_rows"), "origin", "draw"
    )
    remaining = col("rest") - col("words_before")
    cutoff_rows = running_totals.filter((remaining >= 0) & (remaining < col("words")))
    cutoffs = cutoff_rows.select(
        "origin",
        col("draw").alias("last_draw"),
        floor(remaining / col("copies")).alias("last_words"),
    )
    return materialize(budgets.join(cutoffs, "origin", "left"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the total budget by weight, subject to per-source caps. The global windows see one row per source.

    This is water-filling: sources saturate in order of cap / weight. Treating each prefix of that order as capped
    gives a candidate rate in words per unit weight. Any wrong prefix underestimates it, so the maximum is the true rate.
    """
    weighted = sources.withColumns(
        {
            "weight": _source_weight(config),
            "cap": col("source_size") * float(config.max_epochs),
        }
    )
    weighted = weighted.withColumn(
        "cap", when(col("weight") > 0, col("cap")).otherwise(0.0)
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide("cap", "weight"), "origin")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(
        global_window
    ) * config.scale - zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(global_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    rates = weighted.withColumn("rate", try_divide(remaining_words, remaining_weight))
    target = least("cap", col("weight") * F.max("rate").over(global_window))
    return rates.select(*sources.columns, target.alias("target"))


def _source_weight(config: MixConfig) -> Column:
    source_name = col("origin.source")
    weights = config.weights
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        mapped_weight = coalesce(try_element_at(weight_map, source_name), lit(0.0))
        return when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
    weight_index = (
        row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    ) % len(weights)
    return get(lit([float(weight) for weight in weights]), weight_index)


def _apply_sampling_plan(plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    key = col("draw")
    cutoff_key = col("last_draw")
    size = col("size")
    last_epoch_words = (
        when(key < cutoff_key, size)
        .when(key == cutoff_key, least(size, "last_words"))
        .otherwise(0)
    )
    return join_summary(doc_sizes, plan, "origin", "draw").withColumn(
        "taken", col("epochs") * size + last_epoch_words
    )
