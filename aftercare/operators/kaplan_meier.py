"""Kaplan-Meier estimates of observed survival.

Times are whole days up to a horizon. Rows are aggregated per day first, so the window functions process
at most one row per group and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lead,
    product,
    row_number,
    sequence,
    when,
)

Z_95 = 1.959964


def build_life_table(
    df: DataFrame, group_columns: Sequence[str], day: Column, event_column: str
) -> DataFrame:
    """Count ``events`` and ``censored`` rows per group and observed day."""
    return df.groupBy(*group_columns, day.alias("time_days")).agg(
        count_if(col(event_column) == 1).alias("events"),
        count_if(col(event_column) == 0).alias("censored"),
    )


def fill_missing_days(
    life_table: DataFrame, group_columns: Sequence[str], horizon: Column
) -> DataFrame:
    """Add zero-count rows to a life table for the missing days from 1 to ``horizon``."""
    day_window = Window.partitionBy(*group_columns).orderBy("time_days")
    start_day = when(row_number().over(day_window) == 1, 1).otherwise(col("time_days"))
    end_day = coalesce(lead("time_days").over(day_window) - 1, horizon)
    exploded = life_table.withColumn("days", sequence(start_day, end_day)).withColumn(
        "day", explode("days")
    )
    return exploded.selectExpr(
        *group_columns,
        "day AS time_days",
        "IF(day = time_days, events, 0) AS events",
        "IF(day = time_days, censored, 0) AS censored",
    )


def kaplan_meier(life_table: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add ``at_risk``, ``survival`` and its 95% log-log confidence interval (Greenwood's variance) to a life table."""
    day_window = Window.partitionBy(*group_columns).orderBy("time_days")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    greenwood_term = expr("try_divide(events, double(at_risk) * (at_risk - events))")
    half_width = f"IF(survival > 0 AND survival < 1, {Z_95}D * sqrt(variance) / -ln(survival), 0)"
    return (
        life_table.withColumn(
            "at_risk", F.sum(expr("events + censored")).over(at_risk_window)
        )
        .withColumns(
            {
                "survival": product(
                    expr("1 - nvl(try_divide(events, at_risk), 0)")
                ).over(day_window),
                "variance": F.sum(greenwood_term).over(day_window),
            }
        )
        .withColumns(
            {
                "ci_lower": expr(f"pow(survival, exp({half_width}))"),
                "ci_upper": expr(f"pow(survival, exp(-{half_width}))"),
            }
        )
        .drop("variance")
    )
