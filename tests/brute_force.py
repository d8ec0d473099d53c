"""Brute-force reference implementations of the statistics, computed directly from their definitions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def count_pairs(
    time: np.ndarray, event: np.ndarray, risk: np.ndarray
) -> tuple[int, int, int]:
    """Count comparable, concordant and tied pairs."""
    time, event, risk = np.asarray(time), np.asarray(event), np.asarray(risk)
    survives_longer = (time[None] > time[:, None]) | (
        (time[None] == time[:, None]) & (event[None] == 0)
    )
    comparable = (event[:, None] == 1) & survives_longer
    return tuple(
        int((comparable & mask).sum())
        for mask in (True, risk[:, None] > risk, risk[:, None] == risk)
    )


def c_index(time: np.ndarray, event: np.ndarray, risk: np.ndarray) -> float:
    comparable, concordant, tied = count_pairs(time, event, risk)
    return (concordant + tied / 2) / comparable


def ranking_metrics(event: np.ndarray, risk: np.ndarray) -> dict[str, float]:
    event, risk = np.asarray(event), np.asarray(risk)
    return {
        "auc": c_index(np.zeros(len(event)), event, risk),
        "average_precision": np.mean(
            [event[risk >= threshold].mean() for threshold in risk[event == 1]]
        ),
        "brier": np.mean((risk - event) ** 2),
    }


def weighted_brier(
    time: np.ndarray, event: np.ndarray, survival: np.ndarray, day: int
) -> float:
    """Compute the Brier score at ``day`` with inverse probability of censoring weighting (IPCW)."""

    def estimate_censoring_survival(end_day: int) -> float:
        days = np.unique(time[time <= end_day])
        return np.prod(
            [1 - ((time == d) & (event == 0)).sum() / (time >= d).sum() for d in days]
        )

    total = sum(
        survival[i] ** 2 / estimate_censoring_survival(time[i] - 1)
        for i in np.flatnonzero((time <= day) & (event == 1))
    )
    if (time > day).any():
        total += ((1 - survival[time > day]) ** 2).sum() / estimate_censoring_survival(
            day
        )
    return total / len(time)


def standardise(x: np.ndarray, ddof: int) -> np.ndarray:
    sd = x.std(axis=0, ddof=ddof)
    return (x - x.mean(axis=0)) / np.where(sd > 1e-12, sd, np.inf)


def cox_objective(
    coefficients: np.ndarray, x: np.ndarray, time: np.ndarray, event: np.ndarray
) -> float:
    """Compute Efron's partial log-likelihood, averaged over rows, with the default L2 penalty."""
    hazard = np.exp(x @ coefficients)
    total = np.log(hazard[event == 1]).sum()
    for day in np.unique(time[event == 1]):
        tied = hazard[(time == day) & (event == 1)]
        total -= np.log(
            hazard[time >= day].sum() - np.arange(len(tied)) / len(tied) * tied.sum()
        ).sum()
    return total / len(x) - 0.05 * coefficients @ coefficients


def logistic_objective(params: np.ndarray, x: np.ndarray, label: np.ndarray) -> float:
    """Compute the class-balanced, L2-penalised mean log-likelihood. ``params`` starts with the intercept."""
    probability = 1 / (1 + np.exp(-params[0] - x @ params[1:]))
    log_likelihood = (
        np.log(probability[label == 1]).mean()
        + np.log(1 - probability[label == 0]).mean()
    )
    return log_likelihood / 2 - params[1:] @ params[1:] / 2 / len(x)


def weibull_objective(
    params: np.ndarray, x: np.ndarray, time: np.ndarray, event: np.ndarray
) -> float:
    """Compute the mean censored log-likelihood. ``params`` starts with the shape and the log of the scale."""
    shape = params[0]
    scale = np.exp(params[1] + x @ params[2:])
    return np.mean(
        event * np.log(shape / scale * (time / scale) ** (shape - 1))
        - (time / scale) ** shape
    )


def assert_maximum(
    objective: Callable[..., float], params: np.ndarray, *data: np.ndarray
) -> None:
    """Assert that the objective's gradient at ``params``, estimated by central differences, is zero."""
    steps = 1e-5 * np.eye(len(params))
    gradient = [
        (objective(params + step, *data) - objective(params - step, *data)) / 2e-5
        for step in steps
    ]
    np.testing.assert_allclose(gradient, 0, atol=1e-8)
