"""Rule-based quality filtering with adaptive thresholds per language and source, using only DataFrame operations.

Metrics are computed per row. Mergeable quantile sketches then estimate the quartiles of each signal by language and
source, and documents are rejected as outliers using interquartile range (IQR) fences. These fences drop nothing from
a clean source, whereas a fixed percentile cutoff would drop the same fraction from every source.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    percentile_approx,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aftercare.llm.corpus import (
    KEY,
    NON_SPACE,
    document_key,
    pack_row,
    repartition_small_input,
    text_or_empty,
    unpack_row,
    split_words,
)
from aftercare.llm.staging import join_summary, materialize
from aftercare.operators.frames import with_columns_no_pushdown

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Signal(NamedTuple):
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low outliers too."""

    name: str
    numerator: str
    denominator: str
    # Lower bound on the IQR, which would otherwise collapse when most documents score zero.
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.015),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed baseline checks that every document must pass, and settings for the adaptive thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[Signal, ...] = SIGNALS
    # Distance from the quartiles to the thresholds, as a multiple of the IQR.
    fence: float = 3.0
    # A (language, source) group with fewer distinct texts falls back to language-level, then corpus-level thresholds.
    min_group_texts: int = 30
    # The relative rank error of an approximate quartile is at most 1 / sketch_accuracy.
    sketch_accuracy: int = 1000


def evaluate_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``, which must also have ``lang`` and ``source`` columns.

    Returns ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed`` (too short or too repetitive), ``kept``, and
    ``failed_signals`` (signals outside their thresholds). Words are split on ASCII whitespace. A null text has no words
    and fails. A null language or source forms its own group, and null ids are passed through. Duplicate texts count
    once towards the thresholds and get the same result. Thresholds are inclusive. Other columns are ignored, and empty
    input produces empty output.
    """
    return _apply_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_rules`, preserving all input columns regardless of their names."""
    passing_keys = (
        _apply_rules(docs, rules).filter("kept").select(*KEY, "group").distinct()
    )
    return unpack_row(
        docs.select(pack_row(docs), *document_key(), _group_key()).join(
            passing_keys, [*KEY, "group"], "left_semi"
        )
    )


def adaptive_thresholds(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the thresholds per ``lang`` and ``source``, as one ``low``/``high`` struct column per signal."""
    return _compute_thresholds(_compute_metrics(docs, rules), rules).select(
        "group.*", *(signal.name for signal in rules.signals)
    )


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = _compute_metrics(docs, rules)
    joined = join_summary(metrics, _compute_thresholds(metrics, rules), "group", "key")
    failures = (
        when(
            ~_signal_ratio(signal).between(col(signal.name).low, col(signal.name).high),
            signal.name,
        )
        for signal in rules.signals
    )
    evaluated = joined.withColumn("failed_signals", array_compact(array(*failures)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = repartition_small_input(docs).select(
        "doc_id", *document_key(), _group_key(), text_or_empty().alias("text")
    )
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    parsed = with_columns_no_pushdown(texts, words=split_words(text), lines=lines)
    parsed = with_columns_no_pushdown(parsed, windows=_sorted_trigrams(col("words")))
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    count_cols = (expr.cast("long").alias(name) for name, expr in count_exprs.items())
    metrics = materialize(
        parsed.select(
            "doc_id", *KEY, "group", xxhash64(text).alias("text_hash"), *count_cols
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the trigrams of ``words`` with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(trigrams.alias("words"), positions.alias("at")))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return (trigram.words == get(trigrams, index - 1).words) | (
            trigram.words == get(trigrams, index + 1).words
        )

    positions = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram.at, trigram.at + 2),
    )
    return size(array_distinct(flatten(positions)))


def _compute_thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    names = [signal.name for signal in rules.signals]
    ratios = (_signal_ratio(signal).alias(signal.name) for signal in rules.signals)
    texts = (
        metrics.filter(~col("base_failed"))
        .select("group", "text_hash", *ratios)
        .distinct()
    )
    quartiles = (
        percentile_approx(name, [0.25, 0.75], rules.sketch_accuracy).alias(name)
        for name in names
    )
    by_scope = (
        texts.withColumn("scope", explode(_scopes()))
        .groupBy("scope")
        .agg(count("*").alias("n"), *quartiles)
    )
    eligible_scopes = by_scope.filter(
        (col("n") >= rules.min_group_texts) | (size("scope") == 0)
    )
    fences = struct(
        *(_outlier_bounds(signal, rules.fence) for signal in rules.signals)
    ).alias("fences")

    groups = metrics.groupBy("group").count().withColumn("scope", explode(_scopes()))
    candidates = join_summary(
        groups, materialize(eligible_scopes.select("scope", fences)), "scope", "group"
    )
    most_specific_fences = max_by(
        "fences", when(isnotnull("fences"), size("scope"))
    ).alias("fences")
    thresholds = candidates.groupBy("group").agg(
        F.max("count").alias("n_rows"), most_specific_fences
    )
    return materialize(thresholds.select("group", "n_rows", "fences.*"))


def _scopes() -> Column:
    """Return the corpus, language and source scopes as the paths ``[]``, ``[lang]`` and ``[lang, source]``."""
    path = array("group.lang", "group.source")
    return array(*(F.slice(path, 1, depth) for depth in range(3)))


def _signal_ratio(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _outlier_bounds(signal: Signal, iqr_multiplier: float) -> Column:
    q1 = col(signal.name)[0]
    q3 = col(signal.name)[1]
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)
