"""Weibull regression for right-censored times: survival is ``exp(-(t / L) ** k)`` with ``ln L`` linear."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expm1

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

MIN_EVENTS = 20


@dataclass(frozen=True)
class WeibullModel:
    log_scale: LinearPredictor
    shape: float

    def risk(self, df: DataFrame, days: float) -> Column:
        """Return the probability that the event occurs within ``days``."""
        return -expm1(
            -exp(self.shape * (float(np.log(days)) - self.log_scale.value(df)))
        )


def fit_weibull(
    train_df: DataFrame, imputer: Imputer, time_col: str, event_col: str
) -> WeibullModel | None:
    """Fit by unpenalised maximum likelihood. Times must be positive. Returns None for too few events."""
    require_columns(train_df, [time_col, event_col], "the training table")
    with cached_design(train_df, imputer.values(train_df), event_col, time_col) as data:
        return _fit(data, imputer) if data.events >= MIN_EVENTS else None


def fit_weibull_baseline(
    train_df: DataFrame, log_hazard_col: str, time_col: str, event_col: str
) -> WeibullModel:
    """Fit only shape and scale, using the log relative hazard as a fixed offset. Requires at least one event."""
    imputer = Imputer({log_hazard_col: 0.0})
    with cached_design(train_df, imputer.values(train_df), event_col, time_col) as data:
        return _fit(data, imputer, known_slopes=data.sd)


def _fit(
    data: TrainingData, imputer: Imputer, known_slopes: Sequence[float] = ()
) -> WeibullModel:
    """Fit the log cumulative hazard ``k * ln(t) + a + b . x``, a parameterisation with a concave log-likelihood."""
    # Normalise times by their mean and initialise the solver with a constant hazard.
    mean_time = data.total_time / data.rows
    initial_params = np.r_[
        1.0,
        np.log(data.events / data.rows),
        np.zeros(len(data.mean) - len(known_slopes)),
    ]
    free_idx = slice(len(initial_params))

    def objective(params: np.ndarray) -> Derivatives:
        derivatives = data.derivatives(
            lambda batch: _log_likelihood_derivatives(
                batch, np.r_[params, known_slopes], mean_time
            )
        )
        return Derivatives(
            derivatives.value,
            derivatives.gradient[free_idx],
            derivatives.information[free_idx, free_idx],
        )

    shape, intercept, *slopes = np.r_[maximise(objective, initial_params), known_slopes]
    log_scale = LinearPredictor.of(
        imputer, data, -np.array(slopes) / shape, np.log(mean_time) - intercept / shape
    )
    return WeibullModel(log_scale, float(shape))


def _log_likelihood_derivatives(
    batch: Batch, params: np.ndarray, mean_time: float
) -> Derivatives:
    x = np.column_stack(
        [np.log(batch.time / mean_time), np.ones(len(batch.x)), batch.x]
    )
    shape, n_events = params[0], batch.event.sum()
    log_cum_hazard = x @ params
    cum_hazard = np.exp(log_cum_hazard)
    gradient = (batch.event - cum_hazard) @ x
    information = (x.T * cum_hazard) @ x
    gradient[0] += n_events / shape
    information[0, 0] += n_events / shape**2
    return Derivatives(
        n_events * np.log(shape) + batch.event @ log_cum_hazard - cum_hazard.sum(),
        gradient,
        information,
    )
