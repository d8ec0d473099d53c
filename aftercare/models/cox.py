"""Cox proportional hazards with a ridge penalty, Efron's method for ties and the Breslow baseline estimator.

Times are whole days up to a horizon. Each pass over the rows therefore reduces to daily aggregates, and the
risk set totals are their cumulative sums. Rows are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from aftercare.functions.sql import double_literal
from aftercare.models.features import Imputer
from aftercare.models.fitting import (
    Batch,
    Derivatives,
    TrainingData,
    cached_design,
    maximise,
)
from aftercare.models.linear import LinearPredictor
from aftercare.operators.frames import require_columns
from aftercare.tasks import MIN_ROWS

_CENSORED, _EVENT = 0, 1


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model. ``cumulative_hazard`` is the baseline for an average stay at the ascending ``event_days``."""

    predictor: LinearPredictor
    event_days: Sequence[int]
    cumulative_hazard: Sequence[float]

    def partial_hazard(self, df: DataFrame) -> Column:
        """Return each row's hazard relative to an average stay."""
        return exp(self.predictor.value(df))

    def survival_function(
        self, partial_hazard: str, days: Sequence[int] | None = None
    ) -> Column:
        """Return the survival curve as ``(t, s_t)`` structs at ``days``, which defaults to day 0 and each event day."""
        days = [0, *self.event_days] if days is None else days
        hazards = np.r_[0.0, self.cumulative_hazard][
            np.searchsorted(self.event_days, days, side="right")
        ]
        baseline = ", ".join(
            f"struct({t} AS t, {double_literal(h)} AS h)"
            for t, h in zip(days, hazards, strict=True)
        )
        survival = f"IF(point.h = 0, 1D, exp(-point.h * {partial_hazard}))"
        return expr(
            f"transform(array({baseline}), point -> struct(point.t AS t, {survival} AS s_t))"
        )


def fit_cox(
    train_df: DataFrame,
    imputer: Imputer,
    time_col: str,
    event_col: str,
    horizon_days: int,
    penalizer: float = 0.1,
) -> CoxModel | None:
    """Maximise the mean partial log-likelihood minus ``penalizer / 2`` times the sum of squared coefficients.

    ``time_col`` is in days, must not exceed ``horizon_days``, and is rounded up to whole days. Returns None if
    there are too few rows or no events.
    """
    require_columns(train_df, [time_col, event_col], "the training table")
    with cached_design(
        train_df, imputer.values(train_df), event_col, f"ceil({time_col})"
    ) as design:
        if design.rows < MIN_ROWS or design.events == 0:
            return None
        likelihood = _PartialLikelihood(design, horizon_days + 1)
        l2_penalty = penalizer * design.rows
        coefficients = maximise(
            lambda beta: likelihood(beta).penalised(beta, l2_penalty),
            np.zeros(len(design.mean)),
        )
        predictor = LinearPredictor.of(imputer, design, coefficients)
        return CoxModel(
            predictor,
            likelihood.event_days.tolist(),
            likelihood.baseline(coefficients).tolist(),
        )


class _PartialLikelihood:
    """Efron's partial log-likelihood, evaluated in one pass per call.

    The exact Hessian requires either the risk set totals before the pass, or one matrix per day from each
    task. Instead, each pass weights its rows using the previous pass's risk sets. The value and gradient
    are exact, and the Hessian converges to the exact one as the step size shrinks.
    """

    def __init__(self, design: TrainingData, days: int) -> None:
        self._design, self._days = design, days
        self._known_hazards = self._hazards(np.zeros(len(design.mean)))
        self._events = np.rint(self._known_hazards[_EVENT]).astype(np.int64)
        self.event_days = np.flatnonzero(self._events)

    def __call__(self, beta: np.ndarray) -> Derivatives:
        days = self._days
        prev_hazards = self._known_hazards
        prev_at_risk = _risk_set_sums(prev_hazards)
        nodes = {day: efron_nodes(self._events[day]) for day in self.event_days}
        scales = {
            day: weights / (prev_at_risk[day] - fractions * prev_hazards[_EVENT, day])
            for day, (fractions, weights) in nodes.items()
        }
        increments = np.zeros(days)
        tie_corrections = np.zeros(days)
        for day, scale in scales.items():
            increments[day], tie_corrections[day] = scale.sum(), scale @ nodes[day][0]
        row_weights = np.stack(
            [increments.cumsum(), increments.cumsum() - tie_corrections]
        )

        sums, second_moment, gradient = self._design.total(
            lambda batch: _daily_sums(batch, beta, row_weights)
        )
        at_risk = _risk_set_sums(sums)
        log_likelihood = gradient @ beta
        information = second_moment
        total_weight = 0.0
        for day, (fractions, weights) in nodes.items():
            # Efron correction: each tied event uses the day's risk set minus an increasing fraction of its events.
            efron_matrix = np.column_stack([np.ones(len(fractions)), -fractions])
            day_sums = np.stack([at_risk[day], sums[_EVENT, day]])
            hazard = efron_matrix @ day_sums[:, 0]
            first_moments = day_sums[:, 1:]
            log_likelihood -= weights @ np.log(hazard)
            gradient = gradient - (weights / hazard) @ efron_matrix @ first_moments
            information = (
                information
                - first_moments.T
                @ ((efron_matrix.T * (scales[day] / hazard)) @ efron_matrix)
                @ first_moments
            )
            total_weight += scales[day] @ hazard
        if np.isfinite(log_likelihood):
            self._known_hazards = sums[..., 0]
        return Derivatives(
            log_likelihood, gradient, information * self._events.sum() / total_weight
        )

    def baseline(self, beta: np.ndarray) -> np.ndarray:
        """Return the Breslow estimate of the cumulative baseline hazard at each event day."""
        return np.cumsum(
            self._events[self.event_days]
            / _risk_set_sums(self._hazards(beta))[self.event_days]
        )

    def _hazards(self, beta: np.ndarray) -> np.ndarray:
        days = self._days
        (sums,) = self._design.total(
            lambda batch: [_sum_by_day(batch, np.exp(batch.x @ beta)[:, None], days)]
        )
        return sums[..., 0]


def _daily_sums(
    batch: Batch, beta: np.ndarray, row_weights: np.ndarray
) -> list[np.ndarray]:
    """Sum hazards and hazard-weighted features by outcome and day.

    Also returns the weighted second moment and the feature sums over rows with an event.
    """
    hazard = np.exp(batch.x @ beta)
    weighted_features = batch.x * hazard[:, None]
    weight = row_weights[batch.event.astype(int), batch.time.astype(int)]
    sums = _sum_by_day(
        batch, np.column_stack([hazard, weighted_features]), row_weights.shape[1]
    )
    return [sums, (weighted_features.T * weight) @ batch.x, batch.event @ batch.x]


def _sum_by_day(batch: Batch, values: np.ndarray, days: int) -> np.ndarray:
    """Sum each column of ``values``, grouped by outcome (censored or event) and then by day."""
    group_ids = np.ravel_multi_index(
        (batch.event.astype(int), batch.time.astype(int)), (2, days)
    )
    return np.column_stack(
        [np.bincount(group_ids, column, 2 * days) for column in values.T]
    ).reshape(2, days, -1)


def _risk_set_sums(sums: np.ndarray) -> np.ndarray:
    """Convert sums by outcome and day to sums over all rows still at risk on each day."""
    return np.cumsum((sums[_CENSORED] + sums[_EVENT])[::-1], axis=0)[::-1]


def efron_nodes(n_ties: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights for a sum over the fractions ``0, 1/d, ..., (d-1)/d`` of ``d`` tied events.

    A single day may have billions of events. Adjacent fractions are grouped into bins of at most 0.1% of those
    remaining, and each bin is replaced by two nodes with the same mean and variance. This is exact for roughly the
    last thousand fractions, and accurate to rounding error for the rest.
    """
    edges = np.unique(
        np.rint(np.geomspace(1, n_ties + 1, int(1_000 * np.log(n_ties + 1)) + 2))
    )
    bin_sizes = np.diff(edges)
    bin_means = edges[:-1] + (bin_sizes - 1) / 2
    bin_stds = np.sqrt((bin_sizes**2 - 1) / 12)
    return (
        1 - np.r_[bin_means - bin_stds, bin_means + bin_stds] / n_ties,
        np.r_[bin_sizes, bin_sizes] / 2,
    )
