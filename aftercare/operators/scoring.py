"""Apply risk models to stays and requests. All transformations are row-wise and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    get,
    inline,
    least,
    lit,
    posexplode,
)

from aftercare.functions.clinical import risk_level
from aftercare.functions.curves import SurvivalCurve, select_by_task, log_survival_of
from aftercare.settings import RiskThresholds
from aftercare.tasks import Task

RESPONSE_COLUMNS = "task horizon risk risk_percent risk_level survival_function hazard_function rmst".split()
CURVES_SCHEMA = (
    "survival_function array<struct<t: int, s_t: double>>, "
    "hazard_function array<struct<t: int, h_t: double>>, rmst double"
)


class RiskModel(Protocol):
    """A single-task model that provides each row's risk at the horizon and the survival curve shape up to it."""

    @property
    def curve(self) -> SurvivalCurve: ...

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add any input columns that :meth:`score` would derive, so that multiple models can share them."""

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with a risk strictly between 0 and 1."""

    def score_options(self, df: DataFrame, options: Mapping[str, str]) -> DataFrame:
        """Add one risk column per discharge option to the output of :meth:`with_inputs`.

        ``options`` maps output column names to discharge locations.
        """


@dataclass(frozen=True)
class DailyGridModel:
    """A model wrapper that evaluates the survival curves on a daily grid."""

    model: RiskModel

    @property
    def curve(self) -> SurvivalCurve:
        return SurvivalCurve(
            self.model.curve.task.on_daily_grid(), self.model.curve.shape
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        return self.model.with_inputs(df)

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        return self.model.score(df, output_column)

    def score_options(self, df: DataFrame, options: Mapping[str, str]) -> DataFrame:
        return self.model.score_options(df, options)


def with_risks(
    df: DataFrame,
    models: Sequence[RiskModel],
    prefix: str = "",
    options: Sequence[str] = (),
) -> DataFrame:
    """Add ``<prefix><task>_risk`` per model, plus ``<task>_risk_<n>`` for the nth discharge option, if any."""
    original_columns = set(df.columns)
    for model in models:
        df = model.with_inputs(df)
    derived_columns = set(df.columns) - original_columns
    for model in models:
        df = model.score(df, prefix + model.curve.task.risk_column)
        if options:
            df = model.score_options(
                df, _map_risk_columns_to_options(model.curve.task, options)
            )
    return df.drop(*derived_columns)


def unpivot_tasks(
    df: DataFrame,
    tasks: Sequence[Task],
    id_columns: Sequence[str],
    get_exprs: Callable[[Task], Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and task, with ``id_columns``, ``task`` and the task's value columns.

    ``get_exprs`` returns a task's SQL expressions, keyed by output column name.
    """
    structs = []
    for task in tasks:
        fields = "".join(
            f", {expr} AS {name}" for name, expr in get_exprs(task).items()
        )
        structs.append(f"struct('{task.name}' AS task{fields})")
    return df.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")


def get_outcome_columns(task: Task) -> dict[str, str]:
    return {"time_days": task.time_column, "event": task.event_column}


def risk_of(task: Task) -> dict[str, str]:
    return {"risk": task.risk_column}


def outcome_and_risk_of(task: Task) -> dict[str, str]:
    return get_outcome_columns(task) | risk_of(task)


def with_risk_level(scores: DataFrame, thresholds: RiskThresholds) -> DataFrame:
    """Add ``risk_percent`` and ``risk_level``."""
    risk = col("risk")
    return scores.withColumns(
        {"risk_percent": risk * 100, "risk_level": risk_level(risk, thresholds)}
    )


def with_response(
    scores: DataFrame, curves: Sequence[SurvivalCurve], thresholds: RiskThresholds
) -> DataFrame:
    """Add the remaining :data:`RESPONSE_COLUMNS` to rows that have a ``task`` and a ``risk``."""
    # Precompute the logarithm. Inside a task's CASE branch, Spark would re-evaluate it for every grid point.
    df = with_risk_level(scores, thresholds).withColumn(
        "_log_survival", F.expr(log_survival_of("risk"))
    )
    return df.withColumns(
        {
            "horizon": select_by_task(
                curves, lambda curve: lit(curve.task.horizon_name)
            ),
            "survival_function": select_by_task(
                curves, lambda curve: curve.survival_function("_log_survival")
            ),
            "hazard_function": select_by_task(
                curves, lambda curve: curve.hazard_function("_log_survival")
            ),
            "rmst": select_by_task(curves, lambda curve: curve.rmst("_log_survival")),
        }
    ).drop("_log_survival")


def compute_survival_points(
    scores: DataFrame, curves: Sequence[SurvivalCurve]
) -> DataFrame:
    """Return one row per score and task grid point, with ``t``, ``days`` and the survival probability ``s_t``."""
    grid = inline(select_by_task(curves, SurvivalCurve.grid))
    points = scores.withColumn("log_survival", F.expr("ln(1 - risk)")).select("*", grid)
    return points.withColumn("s_t", F.expr("exp(hazard_share * log_survival)"))


def score_requests(
    requests: DataFrame, models: Sequence[RiskModel], options: Sequence[str] = ()
) -> DataFrame:
    """Score accepted ``requests``, dropping those whose task has no model.

    Adds the :func:`with_risks` columns and the ``risk`` for the requested task.
    """
    curves = [model.curve for model in models]
    supported_requests = requests.filter(
        col("task").isin([curve.task.name for curve in curves])
    )
    return _with_task_risk(
        with_risks(supported_requests, models, options=options), curves
    )


def _with_task_risk(requests: DataFrame, curves: Sequence[SurvivalCurve]) -> DataFrame:
    return requests.withColumn(
        "risk", select_by_task(curves, lambda curve: col(curve.task.risk_column))
    )


def score_what_if(
    stays: DataFrame, models: Sequence[RiskModel], options: Sequence[str]
) -> DataFrame:
    """Return one row per stay, task and discharge option, comparing its risk and RMST with the actual plan.

    Only ``discharge_location`` is replaced. The differences show model sensitivity, not a causal effect.
    """
    curves = {model.curve.task: model.curve for model in models}

    def with_rmst(df: DataFrame, prefix: str) -> DataFrame:
        rmst_columns = {
            f"{prefix}{task.name}_rmst": curve.rmst(
                log_survival_of(prefix + task.risk_column)
            )
            for task, curve in curves.items()
        }
        return df.withColumns(rmst_columns)

    def get_prediction_columns(task: Task) -> dict[str, str]:
        name_parts = [
            (prefix, metric)
            for prefix in ("", "current_")
            for metric in ("risk", "rmst")
        ]
        return {
            prefix + metric: f"{prefix}{task.name}_{metric}"
            for prefix, metric in name_parts
        }

    baseline = with_rmst(with_risks(stays, models, "current_", options), "current_")
    scenarios = with_rmst(_unpivot_options(baseline, list(curves), options), "")
    id_columns = ["hadm_id", "discharge_option", "is_current"]
    return _with_risk_and_rmst_changes(
        unpivot_tasks(scenarios, list(curves), id_columns, get_prediction_columns)
    )


def score_request_what_if(
    requests: DataFrame,
    models: Sequence[RiskModel],
    options: Sequence[str],
    thresholds: RiskThresholds,
    prepare_scores: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the full response per accepted request and discharge option, compared with the unmodified request.

    ``prepare_scores`` is a hook to persist, sort or repartition the rows before the curves make them much larger.
    """
    curves = [model.curve for model in models]
    baseline = score_requests(requests, models, options).withColumnRenamed(
        "risk", "current_risk"
    )
    baseline_rmst = select_by_task(
        curves, lambda curve: curve.rmst(log_survival_of("current_risk"))
    )
    baseline = baseline.withColumn("current_rmst", baseline_rmst)
    scenarios = _with_task_risk(
        _unpivot_options(baseline, [curve.task for curve in curves], options), curves
    )
    return _with_risk_and_rmst_changes(
        with_response(prepare_scores(scenarios), curves, thresholds)
    )


def _map_risk_columns_to_options(task: Task, options: Sequence[str]) -> dict[str, str]:
    return {
        f"{task.risk_column}_{index}": option for index, option in enumerate(options)
    }


def _unpivot_options(
    df: DataFrame, tasks: Sequence[Task], options: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per option scored by :func:`with_risks`, with that option's ``<task>_risk``."""
    risk_arrays = {
        task.risk_column: array(*_map_risk_columns_to_options(task, options))
        for task in tasks
    }
    return (
        df.withColumns(risk_arrays)
        .select("*", posexplode(lit(list(options))).alias("_place", "discharge_option"))
        .withColumns({name: get(name, "_place") for name in risk_arrays})
        .drop(
            "_place",
            *(
                name
                for task in tasks
                for name in _map_risk_columns_to_options(task, options)
            ),
        )
        .withColumn("is_current", F.expr("discharge_location <=> discharge_option"))
        .withColumn("discharge_location", col("discharge_option"))
    )


def _with_risk_and_rmst_changes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "risk - current_risk AS risk_change", "rmst - current_rmst AS rmst_change"
    )


def with_proposed_option(
    stays: DataFrame, model: RiskModel, options: Sequence[str]
) -> DataFrame:
    """Add ``proposed_option``, the discharge option with the lowest risk. Ties are broken by list order."""
    df = stays.withColumn("_actual", col("discharge_location"))
    risk_columns = [f"_risk_{index}" for index in range(len(options))]
    for option, risk_column in zip(options, risk_columns, strict=True):
        df = model.score(df.withColumn("discharge_location", lit(option)), risk_column)
    argmin = array_position(array(*risk_columns), least(*risk_columns)).cast("int")
    columns = {
        "discharge_location": col("_actual"),
        "proposed_option": element_at(lit(list(options)), argmin),
    }
    return df.withColumns(columns).drop("_actual", *risk_columns)
