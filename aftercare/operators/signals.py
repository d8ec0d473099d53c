"""Pivot vital signs and lab results from long event tables to one wide row per stay.

Item filters are pushed down to the scan, only a few narrow columns reach the join with the stays, and every summary
supports map-side partial aggregation, so a stay with millions of readings is never held in memory in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by, year

from aftercare.functions.parsing import normalize_keyword, as_number, as_time
from aftercare.functions.sql import double_literal
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.operators.lookup import Lookup
from aftercare.session import create_local_df
from aftercare.settings import Limits

# Signal names are the item dictionary's abbreviations, trimmed and lower-cased.
VITAL_SIGNS = ("sbp", "spo2", "hr", "temperature", "resp_rate")
LABS = tuple(
    "creatinine bun sodium potassium wbc hemoglobin platelet lactate albumin bilirubin_total".split()
)

READING_COLUMNS = ["hadm_id", "signal", "charttime", "value"]

# Maximum number of item ids to inline as literals in the query plan. Larger sets use a join.
MAX_INLINED_ITEMS = 1_000

# SQL aggregate template for each signal statistic.
_AGGREGATES = {
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "latest": "max_by({}, recency)",
    "count": "count({})",
}
VITAL_STATISTICS = ("mean", "min", "max", "count")
LAB_STATISTICS = ("mean", "min", "max", "latest", "count")


class SignalItems:
    """The item dictionary entries that measure a vital sign or a key lab.

    ``item_signals`` maps item ids to signals and takes precedence over the dictionary's abbreviations.
    """

    def __init__(
        self, d_items: DataFrame, item_signals: Mapping[str, str] | None = None
    ) -> None:
        items = d_items.withColumn("signal", normalize_keyword("abbreviation"))
        if item_signals:
            rows = [(int(item_id), signal) for item_id, signal in item_signals.items()]
            overrides = create_local_df(
                d_items.sparkSession, rows, "itemid bigint, chosen string"
            )
            items = items.join(overrides, "itemid", "full").withColumn(
                "signal", coalesce("chosen", "signal")
            )
        self._table = items.filter(col("signal").isin(*VITAL_SIGNS, *LABS)).selectExpr(
            "itemid",
            "signal",
            "signal = 'temperature' AND unitname <=> '°F' AS in_fahrenheit",
        )
        self._first_items = self._table.filter("itemid IS NOT NULL").take(
            MAX_INLINED_ITEMS + 1
        )

    def select(self, events: DataFrame, signals: Sequence[str]) -> DataFrame:
        """Filter ``events`` to the given ``signals`` and add ``signal`` and ``in_fahrenheit``."""
        if len(self._first_items) > MAX_INLINED_ITEMS:
            return events.join(
                self._table.filter(col("signal").isin(*signals)), "itemid"
            )
        items = [item for item in self._first_items if item.signal in signals]
        cases = (
            f"WHEN {_build_item_filter(item for item in items if item.signal == name)} THEN '{name}'"
            for name in signals
        )
        return events.filter(_build_item_filter(items)).selectExpr(
            "*",
            f"CASE {' '.join(cases)} END AS signal",
            f"{_build_item_filter(item for item in items if item.in_fahrenheit)} AS in_fahrenheit",
        )


def _build_item_filter(items: Iterable[Row]) -> str:
    ids = ", ".join(f"{item.itemid}L" for item in items)
    return f"itemid IN ({ids})" if ids else "false"


def parse_readings(events: DataFrame, limits: Limits | None = None) -> DataFrame:
    """Parse ``charttime`` and a numeric ``value`` from the output of :meth:`SignalItems.select`.

    Temperatures are converted to Celsius. ``value`` is null if it can't be parsed or is outside its signal's limits.
    """
    readings = with_columns_no_pushdown(
        events, charttime=as_time("charttime"), value=as_number("valuenum")
    )
    readings = readings.withColumn(
        "value", expr("IF(in_fahrenheit, (value - 32) * 5 / 9, value)")
    )
    if not limits:
        return readings
    range_checks = " ".join(
        f"WHEN '{signal}' THEN {null_outside_limits('value', signal, limits)}"
        for signal in limits
    )
    return readings.withColumn(
        "value", expr(f"CASE signal {range_checks} ELSE value END")
    )


def null_outside_limits(column: str, signal: str, limits: Limits) -> str:
    """Return a SQL expression that nulls out ``column`` values outside the signal's inclusive limits."""
    if signal not in limits:
        return column
    low, high = limits[signal]
    return f"IF({column} >= {double_literal(low)} AND {column} <= {double_literal(high)}, {column}, NULL)"


def in_window(hours: int | None) -> Column:
    """Return a predicate for rows charted during the stay and, unless ``hours`` is None, in its first ``hours``."""
    during_stay = expr("charttime >= admittime AND charttime <= dischtime")
    if hours is None:
        return during_stay
    return during_stay & expr(
        f"unix_seconds(charttime) - unix_seconds(admittime) < {hours * 3600}"
    )


def filter_to_stay_window(
    readings: DataFrame, stays: Lookup, hours: int | None, events: DataFrame
) -> DataFrame:
    """Filter ``readings`` parsed from raw ``events`` to their stay's window, always excluding post-discharge rows."""
    return stays.join(readings, "charttime", keys_from=events).filter(in_window(hours))


def build_signal_aggregates(
    signal: str, stats: Sequence[str], value: str = "value", where: str | None = None
) -> list[Column]:
    """Build the ``<signal>_<stat>`` aggregates of the SQL expression ``value``, with optional SQL filter ``where``."""
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return [
        expr(f"{_AGGREGATES[stat].format(value)} {filter_clause} AS {signal}_{stat}")
        for stat in stats
    ]


def _build_pivot_aggregates(
    signals: Sequence[str], stats: Sequence[str]
) -> list[Column]:
    return [
        column
        for signal in signals
        for column in build_signal_aggregates(
            signal, stats, where=f"signal = '{signal}'"
        )
    ]


def summarise_vitals(readings: DataFrame) -> DataFrame:
    """Return the admission year and vital sign statistics for each stay with a valid reading."""
    by_stay = readings.filter("value IS NOT NULL").groupBy("hadm_id")
    return by_stay.agg(
        year(F.min("admittime")).alias("admityear"),
        *_build_pivot_aggregates(VITAL_SIGNS, VITAL_STATISTICS),
    )


def combine_vitals(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`summarise_vitals` aggregates over disjoint readings into one row per stay."""
    templates = {
        "mean": "try_divide(sum({0}_mean * {0}_count), sum({0}_count))",
        "min": "min({0}_min)",
        "max": "max({0}_max)",
        "count": "sum({0}_count)",
    }
    exprs = (
        f"{templates[stat].format(vital)} AS {vital}_{stat}"
        for vital in VITAL_SIGNS
        for stat in VITAL_STATISTICS
    )
    return summaries.groupBy("hadm_id").agg(
        F.min("admityear").alias("admityear"), *map(expr, exprs)
    )


def summarise_labs(results: DataFrame) -> DataFrame:
    """Return the mean, min, max, latest value and count of each lab, in one row per stay with a valid result."""
    return (
        _filter_valid_lab_results(results)
        .groupBy("hadm_id")
        .agg(*_build_pivot_aggregates(LABS, LAB_STATISTICS))
    )


def latest_labs(results: DataFrame) -> DataFrame:
    """Return the latest valid result and the number of valid results for each admission and lab."""
    by_lab = _filter_valid_lab_results(results).groupBy(
        "hadm_id", col("signal").alias("lab")
    )
    return by_lab.agg(
        max_by("labevent_id", "recency").alias("labevent_id"),
        F.max("charttime").alias("charttime"),
        max_by("value", "recency").alias("latest_value"),
        count("*").alias("result_count"),
    )


def _filter_valid_lab_results(results: DataFrame) -> DataFrame:
    """Keep results with a non-null admission id, time and value, and add the ``recency`` sort key.

    ``recency`` orders by sampling time and then by id. Both are packed into one number, because Spark can use
    hash aggregation for numbers but falls back to sort aggregation for a struct.
    """
    valid_results = results.filter(
        "hadm_id IS NOT NULL AND charttime IS NOT NULL AND value IS NOT NULL"
    )
    return valid_results.withColumn(
        "recency", expr(f"unix_seconds(charttime) * {2**64}BD + nvl(labevent_id, 0)")
    )


def get_latest_values(readings: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return one row per stay with the latest valid value of each signal, breaking ties by the greatest value."""
    # As for lab results, pack the time and tie-breaker into one number.
    # ``asinh`` preserves order and maps any finite double to within ±711.
    tie_breaker = "bigint(sign(value) * least(asinh(abs(value)), 711) * 1e16)"
    recency = expr(f"unix_seconds(charttime) * {2**64}BD + {tie_breaker}")
    by_stay = (
        readings.filter("value IS NOT NULL")
        .withColumn("recency", recency)
        .groupBy("hadm_id")
    )
    return by_stay.agg(*_build_pivot_aggregates(signals, ["latest"])).toDF(
        "hadm_id", *signals
    )
