"""Exact medians for arbitrarily large columns.

Spark's ``median`` collects every distinct value of a group in one task. Clamping the values to a band that
contains the two middle values preserves the median and removes all distinct values outside the band.
The band is found with quantile sketches: each pass over the data narrows it by a factor of about 70, without
shuffling the values, until few enough remain inside.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from aftercare.functions.sql import double_literal, quoted
from aftercare.session import create_local_df

# Aggregate expression that computes the exact median from the output of :func:`with_median_band`.
MEDIAN = (
    "median(CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END)"
)

MAX_BAND_VALUES = 100_000
MAX_GROUPS = 10_000

_QUANTILE_STEPS = 500
_SKETCH_ACCURACY = 2 * _QUANTILE_STEPS
# A two-step margin on each side covers the sketch's half-step error plus rounding.
_MARGIN_STEPS = 2
_BAND_STEPS = 2 * _MARGIN_STEPS + 3

Medians = dict[str, tuple[int, float | None]]


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_columns, feature, value)`` rows, casting the values to double."""
    numeric_df = df.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in map(quoted, columns))
    )
    return numeric_df.unpivot(list(id_columns), None, "feature", "value")


def with_median_band(
    df: DataFrame, keys: Sequence[str], max_values: int = MAX_BAND_VALUES
) -> DataFrame:
    """Add ``low`` and ``high``, the bounds of a narrow band around each group's median ``value``.

    The grouping ``keys`` must be non-null and should have low cardinality, such as feature and split.
    """
    probabilities = ", ".join(
        double_literal(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1)
    )
    in_band_value = "IF(value > low AND value < high, value, NULL)"
    banded = _with_unbounded_band(df)
    band_schema = banded.select(*keys, "low", "high").schema
    while True:
        sketches = banded.groupBy(*keys, "low", "high").agg(
            F.count("value").alias("total"),
            expr("count_if(value <= low) AS below"),
            expr(f"count({in_band_value}) AS inside"),
            expr(
                f"percentile_approx({in_band_value}, array({probabilities}), {_SKETCH_ACCURACY}) AS quantiles"
            ),
        )
        groups = sketches.take(MAX_GROUPS + 1)
        if len(groups) > MAX_GROUPS:
            raise ValueError(
                f"Exact medians are limited to {MAX_GROUPS} groups of {', '.join(keys)}"
            )
        bands = [
            (*(group[key] for key in keys), *_narrow_median_band(group))
            for group in groups
        ]
        banded = df.join(
            broadcast(create_local_df(df.sparkSession, bands, band_schema)), list(keys)
        )
        if all(
            group.inside * _BAND_STEPS / _QUANTILE_STEPS <= max_values
            for group in groups
        ):
            return banded


def _with_unbounded_band(df: DataFrame) -> DataFrame:
    return df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})


def _narrow_median_band(group: Row) -> tuple[float, float]:
    """Narrow the current band using the quantiles of the values inside it, keeping both middle values in range."""
    if not group.inside:
        return group.low, group.high
    lower_rank = (group.total + 1) // 2 - group.below
    upper_rank = group.total // 2 + 1 - group.below
    lower_index = (
        math.floor(lower_rank / group.inside * _QUANTILE_STEPS) - _MARGIN_STEPS
    )
    upper_index = math.ceil(upper_rank / group.inside * _QUANTILE_STEPS) + _MARGIN_STEPS
    return (
        (
            group.quantiles[min(lower_index, _QUANTILE_STEPS)]
            if lower_index >= 0
            else group.low
        ),
        (
            group.quantiles[max(upper_index, 0)]
            if upper_index <= _QUANTILE_STEPS
            else group.high
        ),
    )


def compute_column_medians(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_BAND_VALUES
) -> Medians:
    """Return each column's non-null count and exact median. The median is None if the count is zero."""
    long_df = unpivot_features(df, columns)
    banded = (
        _with_unbounded_band(long_df)
        if df.count() <= max_values
        else with_median_band(long_df, ["feature"], max_values)
    )
    medians = banded.groupBy("feature").agg(F.count("value"), expr(MEDIAN))
    stats_by_column = {
        name: (count, median) for name, count, median in medians.collect()
    }
    return {name: stats_by_column.get(name, (0, None)) for name in columns}
