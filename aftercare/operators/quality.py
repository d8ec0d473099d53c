"""Data quality metrics for the source, Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
)

from aftercare.functions.parsing import as_number, as_time
from aftercare.functions.sql import quoted
from aftercare.operators.frames import union_all, with_columns_no_pushdown
from aftercare.operators.lookup import Lookup
from aftercare.operators.medians import MEDIAN, unpivot_features, with_median_band
from aftercare.operators.signals import in_window
from aftercare.session import create_local_df

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# A single task merges all partial sketches, so cap the number of tasks that build them.
MAX_SKETCH_TASKS = 20_000


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's position, data type, and row, null and character counts in a single pass."""
    metrics = expr(
        "array({})".format(
            ", ".join(
                f"struct(count(*) - count({column}) AS null_count, nvl(sum(length({column})), 0) AS char_count)"
                for column in map(quoted, df.columns)
            )
        )
    )
    column_stats = df.agg(
        count("*").alias("row_count"), metrics.alias("measures")
    ).selectExpr("row_count", "posexplode(measures)")
    column_name, data_type = (
        lit(list(values))[col("pos")] for values in zip(*df.dtypes, strict=True)
    )
    return column_stats.select(
        lit(table_name).alias("table_name"),
        column_name.alias("column_name"),
        expr("pos + 1 AS position"),
        data_type.alias("data_type"),
        "row_count",
        "col.*",
    )


def count_cast_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count the null, parseable and unparseable values of each column in ``parsers`` in a single pass."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("given"),
            count(parse(name)).alias("typed"),
        )
        for name, parse in parsers.items()
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*counts).alias("counts"))
        .selectExpr("row_count", "inline(counts)")
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - given AS null_count",
            "typed AS readable_count",
            "given - typed AS unreadable_count",
        )
    )


def summarise_item_usage(events: DataFrame, d_items: DataFrame) -> DataFrame:
    """Return counts and value statistics for each item in ``events``, with its dictionary entry if it has one."""
    values = events.select("itemid", "hadm_id", as_number("valuenum").alias("number"))
    usage = values.groupBy("itemid").agg(
        count("*").alias("row_count"),
        count_distinct("hadm_id").alias("admission_count"),
        count("number").alias("numeric_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        avg("number").alias("mean_value"),
    )
    enriched = usage.join(d_items, "itemid", "left")
    return enriched.select(
        "itemid", "label", "abbreviation", "unitname", *usage.columns[1:]
    )


def compute_item_quantiles(events: DataFrame) -> DataFrame:
    """Compute the value count and approximate :data:`QUANTILES` for each item with numeric values."""
    values = with_columns_no_pushdown(events, number=as_number("valuenum")).filter(
        "number IS NOT NULL"
    )
    by_item = values.coalesce(MAX_SKETCH_TASKS).groupBy("itemid")
    item_quantiles = by_item.agg(
        count("*").alias("value_count"),
        percentile_approx("number", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return item_quantiles.selectExpr(
        "itemid",
        "value_count",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count in a single pass."""
    sketches = df.coalesce(MAX_SKETCH_TASKS).selectExpr(
        *(
            f"struct(count({column}) AS given, hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS}) AS hll) AS {column}"
            for column in map(quoted, df.columns)
        )
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on row order, but a merged one's doesn't.
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            sketches[name]["given"].alias("value_count"),
            hll_sketch_estimate(
                hll_union(sketches[name]["hll"], sketches[name]["hll"])
            ).alias("distinct_estimate"),
        )
        for name in df.columns
    )
    return sketches.select(inline(array(*column_stats)))


def compute_signal_funnel(
    events: DataFrame,
    readings: DataFrame,
    stays: Lookup,
    signals: Sequence[str],
    window_hours: int | None,
) -> DataFrame:
    """Compute each signal's count of ``events`` after each filter, its stay coverage and its value range."""
    flagged = (
        stays.join(readings, "charttime", "left", keys_from=events)
        .withColumn("in_window", in_window(window_hours))
        .withColumn("kept", expr("IF(in_window, value, NULL)"))
    )
    per_stay_template = """struct(
        count_if(signal = '{0}') AS items,
        count_if(signal = '{0}' AND in_window) AS timely,
        count(IF(signal = '{0}', kept, NULL)) AS kept,
        min(IF(signal = '{0}', kept, NULL)) AS low,
        max(IF(signal = '{0}', kept, NULL)) AS high) AS {0}"""
    totals_template = """struct(
        '{0}' AS signal,
        nvl(sum({0}.items), 0) AS item_rows,
        nvl(sum(IF(hadm_id IS NULL, {0}.items, 0)), 0) AS outpatient_rows,
        nvl(sum({0}.timely), 0) AS window_rows,
        nvl(sum({0}.kept), 0) AS kept_rows,
        count_if({0}.kept > 0) AS stays_with_signal,
        min({0}.low) AS min_value,
        max({0}.high) AS max_value)"""
    valid_counts_sql = ", ".join(f"{signal}.kept" for signal in signals)
    per_stay = flagged.groupBy("hadm_id").agg(
        *(expr(per_stay_template.format(signal)) for signal in signals)
    )
    totals = per_stay.selectExpr(
        f"array({', '.join(map(totals_template.format, signals))}) AS signals",
        f"count_if(least({valid_counts_sql}) > 0) AS complete_stays",
        f"count_if(greatest({valid_counts_sql}) > 0) AS stays_with_any",
    )
    return totals.select(
        inline("signals"),
        "complete_stays",
        "stays_with_any",
        events.selectExpr("count(*)").scalar().alias("input_rows"),
        stays.table.selectExpr("count(*)").scalar().alias("stay_count"),
    ).withColumn(
        "missing_rate", expr("try_divide(stay_count - stays_with_signal, stay_count)")
    )


def compute_diagnosis_metrics(diagnoses: DataFrame) -> DataFrame:
    """Summarise rows, distinct admissions and codes, and primary and unmapped codes, per ICD version and overall."""
    with_rollup = diagnoses.withColumn(
        "version", expr("explode(array(nvl(string(icd_version), 'unknown'), 'all'))")
    )
    admissions = with_rollup.groupBy("version", "hadm_id").agg(
        count("*").alias("rows"),
        expr("count(primary_icd_code) > 0 AS has_primary"),
        expr("count_if(icd_chapter IS NULL) AS unmapped"),
    )
    codes = with_rollup.select("version", "icd_code").distinct()
    rollup_placeholder = create_local_df(
        diagnoses.sparkSession, [("all",)], "version string"
    )
    return (
        union_all([admissions, codes, rollup_placeholder])
        .groupBy("version")
        .agg(
            expr("nvl(sum(rows), 0) AS row_count"),
            count("hadm_id").alias("admission_count"),
            count("icd_code").alias("code_count"),
            expr("avg(int(has_primary)) AS primary_rate"),
            expr("nvl(sum(unmapped), 0) AS unmapped_rows"),
        )
    )


def profile_features(gold: DataFrame, features: Sequence[str]) -> DataFrame:
    """Profile missing values, range, mean and exact median per split and numeric feature. Reads ``gold`` twice."""
    values = with_median_band(
        unpivot_features(gold, features, ["split"]), ["split", "feature"]
    )
    return values.groupBy("split", "feature").agg(
        count("*").alias("row_count"),
        expr("count(*) - count(value) AS missing_count"),
        expr("(count(*) - count(value)) / count(*) AS missing_rate"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        expr(MEDIAN).alias("median_value"),
    )


def compute_source_coverage(
    stays: DataFrame, sources: Sequence[DataFrame]
) -> DataFrame:
    """Compute the fraction of stays per split covered by each source and by ``all`` sources.

    Each DataFrame in ``sources`` has ``hadm_id`` and one boolean column per source, with any number of rows per stay.
    """
    source_flags = union_all(sources)
    source_names = [name for name in source_flags.columns if name != "hadm_id"]
    per_stay = (
        source_flags.groupBy("hadm_id")
        .agg(*(bool_or(name).alias(name) for name in source_names))
        .withColumn("all", expr(" AND ".join(source_names)))
    )
    counts_sql = ", ".join(
        f"'{name}', count_if(`{name}`)" for name in [*source_names, "all"]
    )
    return (
        stays.join(per_stay, "hadm_id", "left")
        .groupBy("split")
        .agg(count("*").alias("stay_count"), expr(f"map({counts_sql}) AS covered"))
        .selectExpr(
            "split", "stay_count", "explode(covered) AS (source, covered_count)"
        )
        .selectExpr(
            "split",
            "source",
            "stay_count",
            "covered_count",
            "covered_count / stay_count AS coverage",
        )
    )


def compute_event_rates(labelled_stays: DataFrame) -> DataFrame:
    """Compute readmission and mortality counts and rates per split, by admission year and for ``all`` years."""
    periods = labelled_stays.withColumn(
        "period", expr("explode(array(string(admityear), 'all'))")
    )
    return periods.groupBy("split", "period").agg(
        count("*").alias("stay_count"),
        count_distinct("subject_id").alias("subject_count"),
        F.sum("readmission_event_30d").alias("readmissions"),
        F.sum("mortality_event_12m").alias("deaths"),
        expr("count_if(days_to_death_after_discharge <= 0) AS deaths_by_discharge"),
        avg("readmission_event_30d").alias("readmission_rate"),
        avg("mortality_event_12m").alias("mortality_rate"),
    )


def audit_leakage(tables: Mapping[str, DataFrame], stays: Lookup) -> DataFrame:
    """Count rows charted after discharge, or charted by discharge but stored later, per table and split."""
    time_columns = [as_time(name).alias(name) for name in ("charttime", "storetime")]
    events = union_all(
        df.select(lit(name).alias("table_name"), "hadm_id", *time_columns)
        for name, df in tables.items()
    )
    is_future = "charttime > index_time"
    is_stored_late = "charttime <= index_time AND storetime > index_time"
    return (
        stays.join(events, "charttime")
        .groupBy("table_name", "split")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(charttime IS NULL) AS untimed_rows"),
            expr(f"count_if({is_future}) AS future_rows"),
            expr(f"count_if({is_stored_late}) AS late_stored_rows"),
            expr(
                f"count(DISTINCT IF({is_future} OR {is_stored_late}, hadm_id, NULL)) AS affected_stays"
            ),
        )
    )


def summarise_splits(gold: DataFrame) -> DataFrame:
    """Summarise each split's size, year range, event counts, and stays with vital signs, labs and diagnoses."""
    return gold.groupBy("split").agg(
        count("*").alias("row_count"),
        count_distinct("subject_id").alias("subject_count"),
        F.min("admityear").alias("first_year"),
        F.max("admityear").alias("last_year"),
        F.sum("readmission_event_30d").alias("readmissions"),
        F.sum("mortality_event_12m").alias("deaths"),
        count("hr_mean").alias("hr_rows"),
        count("creatinine_mean").alias("creatinine_rows"),
        count("icd10_chap_01").alias("diagnosis_rows"),
    )
