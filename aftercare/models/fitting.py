"""Maximum likelihood estimation on Spark using Newton's method, with derivatives aggregated across tasks.

The models have at most a few hundred coefficients, so the Hessian is cheap to aggregate. Using it, a fit
takes about six passes over the data where a quasi-Newton solver takes dozens, and converges to the
optimum at nearly full precision.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aftercare.models.blocks import Arrays, CachedBlocks, as_matrix

log = logging.getLogger(__name__)

MAX_STEPS = 100

# Convergence is quadratic, so the error after a Newton step this small is roughly the step size squared.
STEP_TOLERANCE = 1e-6


class Batch(NamedTuple):
    """Features, times and event indicators for a batch of training rows."""

    x: np.ndarray
    time: np.ndarray
    event: np.ndarray


class Derivatives(NamedTuple):
    """Value, gradient and negative Hessian of an objective at one parameter vector."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    def penalised(
        self, params: np.ndarray, l2_penalty: float | np.ndarray
    ) -> Derivatives:
        """Apply L2 regularisation by subtracting ``l2_penalty / 2`` times the squared coefficients."""
        weights = np.broadcast_to(l2_penalty, params.shape)
        return Derivatives(
            self.value - weights @ params**2 / 2,
            self.gradient - weights * params,
            self.information + np.diag(weights),
        )


@dataclass(frozen=True)
class TrainingData:
    """Cached training data with row and event counts and per-feature mean and standard deviation."""

    blocks: CachedBlocks
    rows: int
    events: int
    total_time: float
    mean: np.ndarray
    sd: np.ndarray

    def total(self, aggregate_fn: Callable[[Batch], Arrays]) -> Arrays:
        """Apply ``aggregate_fn`` to each standardised batch and sum the resulting arrays in one pass."""
        # Zero-variance features are scaled to 0, which drops them from the model.
        mean = self.mean
        scale = np.divide(1.0, self.sd, out=np.zeros(len(self.sd)), where=self.sd > 0)

        def aggregate_block(block: Arrays) -> Arrays:
            x, time, event = block
            return aggregate_fn(Batch((x - mean) * scale, time, event))

        return self.blocks.total(aggregate_block)

    def derivatives(
        self, log_likelihood_fn: Callable[[Batch], Derivatives]
    ) -> Derivatives:
        """Sum a row-additive log-likelihood and its derivatives over all batches."""
        return Derivatives(*self.total(log_likelihood_fn))


@contextmanager
def cached_design(
    train_df: DataFrame,
    feature_exprs: Sequence[str],
    event_expr: str,
    time_expr: str = "0",
    ddof: int = 1,
) -> Iterator[TrainingData]:
    """Cache the training data during a fit. Features, event and time are given as SQL expressions.

    ``ddof`` is 1 for the sample and 0 for the population standard deviation.
    """
    if not feature_exprs:
        raise ValueError("The training table has no feature columns")
    columns = [
        f"array({', '.join(feature_exprs)}) AS x",
        f"double({time_expr}) AS time",
        f"double({event_expr}) AS event",
    ]
    with CachedBlocks(train_df.selectExpr(*columns), _as_batch) as blocks:
        empty_moments = (
            0,
            0,
            0.0,
            np.zeros(len(feature_exprs)),
            np.zeros(len(feature_exprs)),
        )
        n_rows, n_events, total_time, mean, sum_sq_dev = (
            blocks.total(_compute_moments, _merge_moments) or empty_moments
        )
        yield TrainingData(
            blocks,
            n_rows,
            int(n_events),
            total_time,
            mean,
            np.sqrt(sum_sq_dev / max(n_rows - ddof, 1)),
        )


def _as_batch(rows: pa.RecordBatch) -> Batch:
    return Batch(
        as_matrix(rows["x"]), rows["time"].to_numpy(), rows["event"].to_numpy()
    )


class _Moments(NamedTuple):
    rows: int
    events: float
    total_time: float
    mean: np.ndarray
    squared_deviations: np.ndarray


def _compute_moments(block: Arrays) -> _Moments:
    x, time, event = block
    # Shift by the first row so that constant features get an exact mean and exactly zero variance.
    mean = x[0] + (x - x[0]).mean(axis=0)
    return _Moments(
        len(x), event.sum(), time.sum(), mean, ((x - mean) ** 2).sum(axis=0)
    )


def _merge_moments(first: Arrays, second: Arrays) -> _Moments:
    left, right = _Moments(*first), _Moments(*second)
    n_rows = left.rows + right.rows
    delta = right.mean - left.mean
    return _Moments(
        n_rows,
        left.events + right.events,
        left.total_time + right.total_time,
        left.mean + delta * (right.rows / n_rows),
        left.squared_deviations
        + right.squared_deviations
        + delta**2 * (left.rows * right.rows / n_rows),
    )


def maximise(
    objective: Callable[[np.ndarray], Derivatives], initial_params: np.ndarray
) -> np.ndarray:
    """Return the parameters that maximise a concave objective, using Newton's method with step halving."""
    params = initial_params
    current = objective(initial_params)
    step_size = 1.0
    for _ in range(MAX_STEPS):
        step = (
            step_size
            * np.linalg.lstsq(current.information, current.gradient, rcond=1e-12)[0]
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return params + step
        with np.errstate(all="ignore"):
            candidate = objective(params + step)
        is_finite = (
            np.isfinite(candidate.value) and np.isfinite(candidate.information).all()
        )
        if is_finite and candidate.value >= current.value - 1e-12 * abs(current.value):
            params = params + step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    log.warning(
        "The fit did not converge in %d steps; a feature may separate the outcomes",
        MAX_STEPS,
    )
    return params
