"""A two-stage survival model: boosted trees predict a risk score, and a Weibull regression maps it to time to event."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    concat,
    count,
    expr,
    lit,
    zeroifnull,
)

from aftercare.functions.curves import SurvivalCurve, bounded_risk
from aftercare.functions.sql import double_literal
from aftercare.models.features import Imputer, select_features, kind_of
from aftercare.models.trees import Binning, Ensemble, fit_ensemble
from aftercare.models.weibull import WeibullModel, fit_weibull_baseline
from aftercare.operators.admissions import CATEGORY_COLUMNS
from aftercare.operators.frames import with_columns_no_pushdown
from aftercare.operators.gold import LABEL_COLUMNS
from aftercare.settings import BoostingSettings
from aftercare.tasks import MIN_ROWS, TASKS_BY_NAME, Task

CATEGORY_FEATURES = [*CATEGORY_COLUMNS, "primary_diagnosis_group"]

# Maximum number of bins per numeric feature.
BINS = 32

# Accuracy for percentile_approx: the relative rank error of a bin edge is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Boosting makes hundreds of passes, and below this many rows a task's startup overhead exceeds its run time.
_MIN_ROWS_PER_TASK = 50_000

# Each pass runs as a single wave of tasks, unless that would exceed this many rows per task.
_MAX_ROWS_PER_TASK = 2_000_000

# Growing two trees at once takes just over two passes per tree. A third would only add histogram work.
_SPECULATIVE_TREES = 2

SCORE_COLUMN = "_tree_score"


@dataclass(frozen=True)
class TreePreprocessor:
    """Feature preprocessing for the trees, fitted on the train split: imputation values, category levels and bins.

    Each category level seen in training has its own bin. Unseen and null values share the first bin.
    """

    imputer: Imputer
    levels: Mapping[str, Sequence[str]]
    binning: Binning

    @classmethod
    def fit(cls, train_df: DataFrame) -> TreePreprocessor:
        imputer = Imputer.fit(train_df, select_features(train_df, LABEL_COLUMNS))
        levels = _collect_category_levels(train_df)
        numeric_edges = _quantile_edges(train_df, imputer)
        category_edges = [list(range(len(names))) for names in levels.values()]
        return cls(
            imputer,
            levels,
            Binning(
                numeric_edges + category_edges,
                [True] * len(numeric_edges) + [False] * len(category_edges),
            ),
        )

    @property
    def features(self) -> list[str]:
        return [*self.imputer.features, *self.levels]

    def vector(self, df: DataFrame) -> Column:
        """Build the feature vector expression for ``df``, which may be missing some or all feature columns."""
        codes = [
            (
                zeroifnull(array_position(lit(list(levels)), col(name)))
                if levels and name in df.columns
                else lit(0)
            )
            for name, levels in self.levels.items()
        ]
        return concat(
            expr(f"array({', '.join(self.imputer.values(df))})"), array(*codes)
        )

    @property
    def column(self) -> str:
        """Column name for :meth:`vector`, shared by identical preprocessors."""
        return f"_tree_inputs_{sha256(repr(self).encode()).hexdigest()[:16]}"

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add :meth:`vector` to ``df`` as :attr:`column`, unless that column already exists."""
        # Building the array inside the scoring call would first copy every feature column, in a single
        # generated method that is slow to compile and runs slowly until it is compiled.
        return (
            df
            if self.column in df.columns
            else with_columns_no_pushdown(df, **{self.column: self.vector(df)})
        )

    def with_score(self, df: DataFrame, ensemble: Ensemble) -> DataFrame:
        """Add :data:`SCORE_COLUMN` to ``df`` using an ensemble trained with this preprocessor."""
        scored_df = self.with_vector(df).withColumn(
            SCORE_COLUMN, ensemble.score(col(self.column))
        )
        return scored_df if self.column in df.columns else scored_df.drop(self.column)


def _quantile_edges(train_df: DataFrame, imputer: Imputer) -> list[list[float]]:
    """Compute approximate equal-frequency bin edges for each numeric feature. Flags get a single edge at 0."""
    probabilities = ", ".join(double_literal(i / BINS) for i in range(BINS - 1))
    quantile_exprs = (
        (
            "array(0D)"
            if kind_of(name) == "flag"
            else f"percentile_approx({value}, array({probabilities}), {_QUANTILE_ACCURACY})"
        )
        for name, value in zip(imputer.features, imputer.values(train_df), strict=True)
    )
    return [
        sorted(set(quantiles or ()))
        for quantiles in train_df.agg(*map(expr, quantile_exprs)).first()
    ]


def _collect_category_levels(train_df: DataFrame) -> dict[str, list[str]]:
    distinct_levels = (
        train_df.unpivot([], CATEGORY_FEATURES, "feature", "level")
        .dropna()
        .distinct()
        .collect()
    )
    return {
        name: sorted(row.level for row in distinct_levels if row.feature == name)
        for name in CATEGORY_FEATURES
    }


@dataclass(frozen=True)
class BoostedWeibull:
    task_name: str
    inputs: TreePreprocessor
    ensemble: Ensemble
    weibull: WeibullModel

    @property
    def curve(self) -> SurvivalCurve:
        return SurvivalCurve(TASKS_BY_NAME[self.task_name], self.weibull.shape)

    def with_inputs(self, df: DataFrame) -> DataFrame:
        return self.inputs.with_vector(df)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.with_score_and_risk(df, output_col).drop(SCORE_COLUMN)

    def with_score_and_risk(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ensemble score as :data:`SCORE_COLUMN` and the resulting risk as ``output_col``."""
        scored_df = self.inputs.with_score(df, self.ensemble)
        return self._with_risk(scored_df, output_col)

    def score_options(self, df: DataFrame, options: Mapping[str, str]) -> DataFrame:
        preprocessor = self.inputs
        feature = "discharge_location"
        code_by_level = {
            level: code
            for code, level in enumerate(preprocessor.levels[feature], start=1)
        }
        codes = [code_by_level.get(option, 0) for option in options.values()]
        scores = self.ensemble.scores_with(
            col(preprocessor.column), preprocessor.features.index(feature), codes
        )
        for index, output_col in enumerate(options):
            df = self._with_risk(df.withColumn(SCORE_COLUMN, scores[index]), output_col)
        return df.drop(SCORE_COLUMN)

    def _with_risk(self, scored_df: DataFrame, output_col: str) -> DataFrame:
        return scored_df.withColumn(
            output_col,
            bounded_risk(self.weibull.risk(scored_df, self.curve.task.horizon_days)),
        )


def fit_boosted_weibull(
    stays: DataFrame,
    preprocessor: TreePreprocessor,
    task: Task,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 42,
    fits: int = 1,
) -> BoostedWeibull | None:
    """Fit the model on the train split of ``stays``. The validation split only selects the number of trees.

    ``fits`` is the number of models being trained concurrently, which share the available cores.
    Returns None if the train split has too few rows or only one class.
    """
    train_df = stays.filter("split = 'train'")
    n_rows, n_events = train_df.agg(count("*"), F.sum(task.event_column)).first()
    if n_rows < MIN_ROWS or n_events in (0, n_rows):
        return None
    examples = stays.filter("split IN ('train', 'val')").select(
        col("hadm_id").alias("key"),
        preprocessor.vector(stays).alias("x"),
        ceil(task.time_column).alias("day"),
        col(task.event_column).alias("event"),
        (col("split") == "val").alias("held_out"),
    )
    n_cores = max(stays.sparkSession.sparkContext.defaultParallelism // fits, 2)
    n_partitions = max(
        min(1 + n_rows // _MIN_ROWS_PER_TASK, n_cores), 1 + n_rows // _MAX_ROWS_PER_TASK
    )
    ensemble = fit_ensemble(
        examples,
        preprocessor.binning,
        task.horizon_days,
        settings,
        seed,
        n_partitions,
        _SPECULATIVE_TREES,
    )
    scored_df = preprocessor.with_score(train_df, ensemble)
    # The score is already a log hazard. Fitting a slope on the trees' training rows would amplify their overfitting.
    weibull = fit_weibull_baseline(
        scored_df, SCORE_COLUMN, task.time_column, task.event_column
    )
    return BoostedWeibull(task.name, preprocessor, ensemble, weibull)
