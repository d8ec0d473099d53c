"""Single scoring interface that selects either the formula-based or the trained models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.curves import SurvivalCurve
from aftercare.models import formula
from aftercare.models.features import Imputer
from aftercare.operators import requests, scoring
from aftercare.operators.frames import repartition_small_scan
from aftercare.operators.scoring import RiskModel
from aftercare.plans.features.jobs import FILL_VALUES
from aftercare.plans.tables import TableResolver
from aftercare.plans.training.survival import load_or_train_models
from aftercare.session import checkpoint
from aftercare.sources.lake import Lake, Source, open_lake
from aftercare.tasks import TASKS, Task


def enable_trained_models(spark: SparkSession, source: Source) -> Lake:
    """Return the lake for ``source``, configured to score with its trained models."""
    lake = open_lake(spark, source)
    return replace(lake, settings=replace(lake.settings, risk_model="learned"))


class Scorer:
    """Scores a lake's stays and requests with the models selected by ``settings.risk_model``.

    Raises ``ValueError`` if any task has too little training data to fit a model, unless ``require_all`` is false.
    """

    def __init__(self, tables: TableResolver, require_all: bool = True) -> None:
        self._tables = tables
        self._learned = tables.settings.risk_model == "learned"
        self.cuts = tables.settings.risk_cuts
        self.options = tables.settings.discharge_options
        self.models: Sequence[RiskModel] = (
            load_or_train_models(tables)
            if self._learned
            else formula.formula_models(tables.settings)
        )
        if tables.settings.mortality_grid == "daily":
            self.models = list(map(scoring.DailyGridModel, self.models))
        if require_all and len(self.models) < len(TASKS):
            raise ValueError(
                "The train split is too small, or has too few events, to learn a model of each task"
            )

    @property
    def curves(self) -> list[SurvivalCurve]:
        return [model.curve for model in self.models]

    @property
    def tasks(self) -> list[Task]:
        return [curve.task for curve in self.curves]

    def model(self, task: Task) -> RiskModel:
        return next(
            model for model in self.models if model.curve.task.name == task.name
        )

    def inputs(self, labelled: bool = False, with_ward: bool = False) -> DataFrame:
        """Return stays with their model features. Labels and wards are joined only when requested."""
        tables = self._tables
        if not self._learned:
            return formula.stay_inputs(
                tables.labelled_stays if labelled else tables.stays
            )
        return tables.gold_in_context if with_ward else tables.gold

    def scored_stays(
        self, labelled: bool = False, with_ward: bool = False
    ) -> DataFrame:
        """Return one row per stay with a risk column per task."""
        return scoring.with_risks(self.inputs(labelled, with_ward), self.models)

    def scores(self) -> DataFrame:
        """Return one row per stay and task with its ``risk`` and the observed ``time_days`` and ``event``."""
        id_cols = ["hadm_id", "split", "admityear"]
        return scoring.unpivot_tasks(
            self.scored_stays(labelled=True),
            self.tasks,
            id_cols,
            scoring.outcome_and_risk_of,
        )

    def risks_for_curves(self) -> DataFrame:
        """Return one row per stay and task with its ``risk``."""
        scored_df = scoring.with_risks(self._inputs_for_curves(), self.models)
        return scoring.unpivot_tasks(
            scored_df, self.tasks, ["hadm_id"], scoring.risk_of
        )

    def what_if(self) -> DataFrame:
        """Return one row per stay, task and discharge option, compared with the actual discharge plan."""
        return scoring.score_what_if(
            self._inputs_for_curves(), self.models, self.options.locations
        )

    def score_requests(self, parsed_df: DataFrame) -> DataFrame:
        """Return the accepted requests in ``parsed_df`` (batch or streaming) with a ``risk`` column."""
        accepted_df = requests.get_accepted_requests(parsed_df)
        if not self._learned:
            accepted_df = formula.request_inputs(accepted_df, self._request_defaults)
        return scoring.score_requests(accepted_df, self.models)

    def responses(
        self, parsed_df: DataFrame, checkpoint_scores: bool = False
    ) -> DataFrame:
        """Build the full response for each accepted request. Formula-based responses include an ``imputed`` flag.

        Set ``checkpoint_scores`` when the result will be reused, so trained-model risks are computed only once.
        """
        scored_df = self.score_requests(parsed_df)
        if checkpoint_scores and self._learned:
            scored_df = checkpoint(scored_df.select("request_id", "task", "risk"))
        responses_df = scoring.with_response(scored_df, self.curves, self.cuts)
        return responses_df.select(
            "request_id",
            *([] if self._learned else ["imputed"]),
            *scoring.RESPONSE_COLUMNS,
        )

    def _inputs_for_curves(self) -> DataFrame:
        scan_df = (
            self._tables.gold if self._learned else self._tables.source("admissions")
        )
        return repartition_small_scan(self.inputs(), "hadm_id", scan_df)

    @cached_property
    def _request_defaults(self) -> Imputer:
        """The request imputer, fitted once and saved so that responses stay consistent across stream restarts."""
        imputer = self._tables.load_model(FILL_VALUES, Imputer)
        if imputer is None:
            imputer = formula.request_defaults(self._tables.index)
            self._tables.save_model(FILL_VALUES, imputer)
        return imputer
