"""A risk model with configured coefficients, used until a trained model is available."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log1p, when

from aftercare.functions.clinical import days_between
from aftercare.functions.curves import SurvivalCurve, bounded_risk
from aftercare.models.features import Imputer
from aftercare.operators.gold import LENGTH_OF_STAY
from aftercare.session import checkpoint
from aftercare.settings import RiskFormula, Settings
from aftercare.tasks import MORTALITY, READMISSION, Task


@dataclass(frozen=True)
class FormulaModel:
    """Scores rows that have an ``age``, fractional ``stay_days`` and a canonical ``discharge_location``."""

    task: Task
    formula: RiskFormula

    @property
    def curve(self) -> SurvivalCurve:
        return SurvivalCurve(self.task, self.formula.shape)

    def with_inputs(self, df: DataFrame) -> DataFrame:
        return df

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        formula, age = self.formula, col("age")
        location_terms = [
            when(
                col("discharge_location") == location,
                (float(pivot_age) - age) / scale_years,
            )
            for location, (pivot_age, scale_years) in formula.location_terms.items()
        ]
        log_odds = (
            formula.intercept
            + formula.per_year_of_age * age
            + formula.per_log_day * log1p("stay_days")
        )
        risk = 1 / (1 + exp(-(log_odds + coalesce(*location_terms, lit(0.0)))))
        return df.withColumn(output_col, bounded_risk(F.round(risk, 6)))

    def score_options(self, df: DataFrame, options: Mapping[str, str]) -> DataFrame:
        df = df.withColumn("_planned", col("discharge_location"))
        for output_col, location in options.items():
            df = self.score(
                df.withColumn("discharge_location", lit(location)), output_col
            )
        return df.withColumn("discharge_location", col("_planned")).drop("_planned")


def formula_models(settings: Settings) -> list[FormulaModel]:
    return [
        FormulaModel(READMISSION, settings.readmission_formula),
        FormulaModel(MORTALITY, settings.mortality_formula),
    ]


def stay_inputs(stays_df: DataFrame) -> DataFrame:
    """Prepare index stays for formula scoring by adding ``stay_days``."""
    return stays_df.withColumn("stay_days", days_between("admittime", "dischtime"))


def request_defaults(stays_df: DataFrame) -> Imputer:
    """Fit a median imputer on the train split for requests with a missing age or length of stay."""
    train_df = stays_df.filter("split = 'train'").selectExpr(
        "age", f"duration_days AS {LENGTH_OF_STAY}"
    )
    return Imputer.fit(checkpoint(train_df), train_df.columns)


def request_inputs(requests_df: DataFrame, imputer: Imputer) -> DataFrame:
    """Prepare accepted requests for formula scoring. ``imputed`` flags rows with a replaced null or negative value."""
    age, stay_days = (
        when(col(name) >= 0, col(name)) for name in ("age", LENGTH_OF_STAY)
    )
    return requests_df.withColumns(
        {
            "imputed": age.isNull() | stay_days.isNull(),
            "age": coalesce(age, lit(imputer.fill_values["age"])),
            "stay_days": coalesce(stay_days, lit(imputer.fill_values[LENGTH_OF_STAY])),
        }
    )
