"""Schema-based feature selection and missing-value imputation, fitted on the train split only."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, NumericType

from aftercare.functions.sql import double_literal, quoted
from aftercare.operators.diagnoses import CHAPTER_PREFIX
from aftercare.operators.frames import require_columns
from aftercare.operators.gold import EMBEDDING_PREFIX, LABEL_COLUMNS
from aftercare.operators.medians import Medians, compute_column_medians

GENDER = "gender"

# Identifier, metadata and outcome columns of a stay, excluded to prevent data leakage.
EXCLUDED_FEATURES = frozenset(
    [
        *"subject_id patient_id hadm_id stay_id admittime dischtime index_time".split(),
        *"split admityear anchor_year source_dataset note_count".split(),
        *LABEL_COLUMNS,
        *"next_admittime days_to_next_admission dod deathtime days_to_death days_to_death_after_discharge".split(),
        *"duration_days event_flag_mortality event_flag_readmission".split(),
        *"time_days time_months event_observed readmit_30d".split(),
    ]
)


def select_features(
    df: DataFrame, label_cols: Iterable[str] = (), without: Collection[str] = ()
) -> list[str]:
    """Validate that ``label_cols`` exist and return the eligible gender, numeric and boolean feature columns."""
    require_columns(df, label_cols, "the training table")
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    candidates = dict.fromkeys(
        [GENDER, *numeric_cols] if GENDER in df.columns else numeric_cols
    )
    return [
        name
        for name in candidates
        if name not in EXCLUDED_FEATURES and name not in without
    ]


def kind_of(feature: str) -> str:
    """Return the feature type. ``flag`` and ``embedding`` are imputed with 0, other types with the train median."""
    if feature.startswith(CHAPTER_PREFIX):
        return "flag"
    if feature.startswith(EMBEDDING_PREFIX):
        return "embedding"
    return "gender" if feature == GENDER else "numeric"


def _as_double(feature: str, column_types: Mapping[str, str]) -> str:
    """Build SQL that casts a feature to double. Missing, NaN or unparseable values and absent columns yield null."""
    if feature not in column_types:
        return "double(NULL)"
    if feature == GENDER and column_types[feature] == "string":
        return "CASE WHEN gender IN ('M', 'm') THEN 1D WHEN gender IN ('F', 'f') THEN 0D END"
    return f"nanvl(try_cast({quoted(feature)} AS DOUBLE), double(NULL))"


def compute_train_medians(train_df: DataFrame, features: Sequence[str]) -> Medians:
    """Return the non-null count and exact median of each median-imputed feature."""
    median_cols = [name for name in features if kind_of(name) in ("gender", "numeric")]
    if not median_cols:
        return {}
    dtypes = dict(train_df.dtypes)
    numeric_df = train_df.selectExpr(
        *(f"{_as_double(name, dtypes)} AS {quoted(name)}" for name in median_cols)
    )
    return compute_column_medians(numeric_df, median_cols)


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values from an ordered mapping of numeric features to fill values."""

    fill_values: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Imputer:
        return cls.from_medians(compute_train_medians(train_df, features), features)

    @classmethod
    def from_medians(cls, medians: Medians, features: Sequence[str]) -> Imputer:
        median_by_feature = {name: median for name, (_, median) in medians.items()}
        return cls({name: median_by_feature.get(name) or 0.0 for name in features})

    @property
    def features(self) -> list[str]:
        return list(self.fill_values)

    def restricted_to(self, features: Iterable[str]) -> Imputer:
        return Imputer({name: self.fill_values[name] for name in features})

    def absent_from(self, df: DataFrame) -> list[str]:
        """Return the features missing from ``df``, sorted by name."""
        return sorted(set(self.fill_values) - set(df.columns))

    def values(self, df: DataFrame) -> list[str]:
        """Return one SQL expression per feature that evaluates to a non-null double on ``df``."""
        dtypes = dict(df.dtypes)
        return [
            f"coalesce({_as_double(name, dtypes)}, {double_literal(fill)})"
            for name, fill in self.fill_values.items()
        ]

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select ``passthrough_cols`` followed by all imputed features."""
        feature_exprs = (
            f"{expr} AS {quoted(name)}"
            for name, expr in zip(self.features, self.values(df), strict=True)
        )
        return df.selectExpr(*passthrough_cols, *feature_exprs)

    def align(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Apply :meth:`transform` and list the features missing from ``df`` in ``added_columns``."""
        annotated_df = df.withColumn(
            "added_columns", lit(",".join(self.absent_from(df)))
        )
        return self.transform(annotated_df, [*passthrough_cols, "added_columns"])
