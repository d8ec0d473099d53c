"""Linear predictor over standardised features, shared by the Cox, logistic and Weibull models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercare.functions.sql import double_literal, balanced_sum
from aftercare.models.features import Imputer
from aftercare.models.fitting import TrainingData


@dataclass(frozen=True)
class LinearPredictor:
    """Fitted parameters needed for scoring: fill values, scaling statistics and standardised coefficients."""

    imputer: Imputer
    mean: Sequence[float]
    sd: Sequence[float]
    coefficients: Sequence[float]
    intercept: float = 0.0

    @classmethod
    def of(
        cls,
        imputer: Imputer,
        data: TrainingData,
        coefficients: np.ndarray,
        intercept: float = 0.0,
    ) -> LinearPredictor:
        masked_coefficients = np.where(data.sd > 0, coefficients, 0.0)
        return cls(
            imputer,
            data.mean.tolist(),
            data.sd.tolist(),
            masked_coefficients.tolist(),
            float(intercept),
        )

    def value(self, df: DataFrame) -> Column:
        """Return the linear predictor as a column. Any feature missing from ``df`` is imputed."""
        feature_params = zip(
            self.imputer.values(df), self.mean, self.sd, self.coefficients, strict=True
        )
        terms = [
            f"({expr} - {double_literal(mean)}) * {double_literal(coef / sd)}"
            for expr, mean, sd, coef in feature_params
            if sd > 0
        ]
        return F.expr(balanced_sum([double_literal(self.intercept), *terms]))

    def ratios(self) -> list[tuple[str, float, float, float]]:
        """Return ``(name, mean, sd, exp(coefficient))`` for each feature."""
        return list(
            zip(
                self.imputer.features,
                self.mean,
                self.sd,
                np.exp(self.coefficients).tolist(),
                strict=True,
            )
        )
