"""Weibull survival curves derived from the risk at the prediction horizon.

A Weibull curve is determined by its shape ``k`` and one point. Using the risk at horizon ``H`` as that point,
survival at day ``d`` is ``(1 - risk) ** ((d / H) ** k)``. Every risk model therefore only has to supply
a risk per row and one shape parameter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)

from aftercare.functions.sql import double_literal, balanced_sum
from aftercare.tasks import Task

RISK_MARGIN = 1e-6


def bounded_risk(risk: Column) -> Column:
    """Clamp ``risk`` strictly between 0 and 1 so survival is positive and hazards are finite. Nulls are preserved."""
    return when(
        risk.isNotNull(), least(greatest(risk, lit(RISK_MARGIN)), lit(1 - RISK_MARGIN))
    )


def log_survival_of(risk_col: str) -> str:
    """Return a SQL expression for log survival at the horizon, given the name of a risk column."""
    return f"ln(1 - {risk_col})"


@dataclass(frozen=True)
class SurvivalCurve:
    """Weibull survival curves for one task. Methods take a SQL expression for log survival at the horizon."""

    task: Task
    shape: float

    @property
    def hazard_shares(self) -> list[float]:
        """Cumulative hazard at each grid point, as a fraction of the cumulative hazard at the horizon."""
        return [
            (day / self.task.horizon_days) ** self.shape for day in self.task.grid_days
        ]

    def grid(self) -> Column:
        """Return an array of ``(t, days, hazard_share)`` structs, one per grid point."""
        points = (
            f"struct({t} AS t, {day} AS days, {double_literal(share)} AS hazard_share)"
            for t, (day, share) in enumerate(
                zip(self.task.grid_days, self.hazard_shares, strict=True)
            )
        )
        return expr(f"array({', '.join(points)})")

    def survival_function(self, log_survival: str) -> Column:
        """Return ``(t, s_t)`` for each grid point, with survival decreasing from 1 to ``1 - risk``."""
        return _build_curve_points(0, "s_t", self._survival(log_survival))

    def hazard_function(self, log_survival: str) -> Column:
        """Return ``(t, h_t)`` for ``t >= 1``, where ``h_t`` is the cumulative hazard increment since ``t - 1``."""
        deltas = (
            double_literal(previous - current)
            for previous, current in pairwise(self.hazard_shares)
        )
        return _build_curve_points(
            1, "h_t", [f"{delta} * {log_survival}" for delta in deltas]
        )

    def rmst(self, log_survival: str) -> Column:
        """Compute the restricted mean survival time, in grid steps, using the trapezoidal rule."""
        _, *interior, last = self._survival(log_survival)
        return expr(balanced_sum([f"(1 + {last}) / 2", *interior]))

    def _survival(self, log_survival: str) -> list[str]:
        return [
            f"exp({double_literal(share)} * {log_survival})"
            for share in self.hazard_shares
        ]


def _build_curve_points(start: int, field_name: str, exprs: Sequence[str]) -> Column:
    """Zip SQL ``exprs`` with an index ``t``. Unrolled for codegen, since Spark would interpret a ``transform``."""
    times = expr(f"sequence({start}, {start + len(exprs) - 1})")
    return arrays_zip(
        times.alias("t"), expr(f"array({', '.join(exprs)})").alias(field_name)
    )


def select_by_task(
    curves: Sequence[SurvivalCurve], build_expr: Callable[[SurvivalCurve], Column]
) -> Column:
    """Select ``build_expr(curve)`` for the curve matching each row's ``task`` column."""
    return coalesce(
        *(when(col("task") == curve.task.name, build_expr(curve)) for curve in curves)
    )
