"""Class-balanced logistic regression with a ridge penalty."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from aftercare.models.features import Imputer
from aftercare.models.fitting import Batch, Derivatives, cached_design, maximise
from aftercare.models.linear import LinearPredictor
from aftercare.operators.frames import require_columns
from aftercare.tasks import MIN_ROWS


@dataclass(frozen=True)
class LogisticModel:
    predictor: LinearPredictor

    def probability(self, df: DataFrame) -> Column:
        return 1 / (1 + exp(-self.predictor.value(df)))


def probability_or_null(model: LogisticModel | None, df: DataFrame) -> Column:
    """Return the predicted probability, or null if no model was fitted so that reports still count the rows."""
    return lit(None).cast("double") if model is None else model.probability(df)


def fit_logistic(
    train_df: DataFrame, imputer: Imputer, label_col: str, l2_penalty: float = 1.0
) -> LogisticModel | None:
    """Minimise the weighted log loss plus ``l2_penalty / 2`` times the squared coefficients.

    Each class gets half of the total weight. The intercept is not penalised. Returns None for too few rows or
    a single class.
    """
    require_columns(train_df, [label_col], "the training table")
    with cached_design(train_df, imputer.values(train_df), label_col, ddof=0) as data:
        if data.rows < MIN_ROWS or data.events in (0, data.rows):
            return None
        class_weights = data.rows / (
            2 * np.array([data.rows - data.events, data.events])
        )
        penalties = np.r_[0.0, np.full(len(data.mean), l2_penalty)]

        def objective(params: np.ndarray) -> Derivatives:
            return data.derivatives(
                lambda batch: _log_likelihood_derivatives(batch, params, class_weights)
            ).penalised(params, penalties)

        intercept, *coefficients = maximise(objective, np.zeros(len(penalties)))
        return LogisticModel(
            LinearPredictor.of(imputer, data, np.array(coefficients), intercept)
        )


def _log_likelihood_derivatives(
    batch: Batch, params: np.ndarray, class_weights: np.ndarray
) -> Derivatives:
    x = np.column_stack([np.ones(len(batch.x)), batch.x])
    sample_weight = class_weights[batch.event.astype(int)]
    log_odds = x @ params
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    return Derivatives(
        sample_weight @ (batch.event * log_odds - softplus),
        (sample_weight * (batch.event - probability)) @ x,
        (x.T * (sample_weight * probability * (1 - probability))) @ x,
    )
