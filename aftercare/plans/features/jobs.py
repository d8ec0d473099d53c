"""Build imputed numeric model inputs from Gold."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftercare.models import features
from aftercare.models.features import Imputer
from aftercare.operators.frames import find_missing_columns, require_columns, union_all
from aftercare.operators.gold import LABEL_COLUMNS
from aftercare.operators.sampling import sample_with_stratum_cap
from aftercare.plans.job import Job
from aftercare.session import checkpoint, create_local_df
from aftercare.sources import catalog
from aftercare.sources.lake import Source

FILL_VALUES = "fill_values"


def filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def fit_imputer(
    job: Job,
    train: DataFrame,
    label_columns: Iterable[str] = LABEL_COLUMNS,
    without: Collection[str] = (),
) -> Imputer:
    """Select features from ``train``'s schema, report them, and fit an imputer on them."""
    feature_columns = features.select_features(train, label_columns, without)
    job.report(
        features=feature_columns,
        feature_counts=dict(Counter(map(features.kind_of, feature_columns))),
    )
    return Imputer.fit(train, feature_columns)


def train_medians(spark: SparkSession, source: Source) -> DataFrame:
    """Compute and save exact train split medians for imputation. Features without a median are filled with 0."""
    with Job("train_medians", spark, source) as job:
        medians = features.compute_train_medians(
            filter_train_split(job.gold), features.select_features(job.gold)
        )
        imputer = Imputer.from_medians(medians, list(medians))
        job.save_model(FILL_VALUES, imputer)
        rows = [
            (name, count, median, imputer.fill_values[name])
            for name, (count, median) in medians.items()
        ]
        schema = (
            "feature string, value_count bigint, median_value double, fill_value double"
        )
        return job.write(catalog.TRAIN_MEDIANS, create_local_df(spark, rows, schema))


def model_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's features as non-null doubles, excluding leakage columns and imputing from train only."""
    with Job("model_matrix", spark, source) as job:
        return fit_imputer(job, filter_train_split(job.gold)).transform(
            job.gold, ["hadm_id", "split"]
        )


def align_splits(
    spark: SparkSession, source: Source, splits: Mapping[str, DataFrame]
) -> DataFrame:
    """Align separately stored split tables to the feature schema of ``splits["train"]``.

    Missing feature columns are added with their fill values and listed in ``added_columns``.
    """
    with Job("split_column_alignment", spark, source) as job:
        for name, df in splits.items():
            require_columns(df, LABEL_COLUMNS, name)
        held_out = {name: df for name, df in splits.items() if name != "train"}
        job.report(missing_against_each_other=find_missing_columns(**held_out))
        imputer = fit_imputer(job, splits["train"])
        tagged_splits = (
            df.withColumn("split", lit(name)) for name, df in splits.items()
        )
        return union_all(
            imputer.align(df, ["hadm_id", "split"]) for df in tagged_splits
        )


def training_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a reproducible, capped sample of stays with in-hospital labels from each split, for quick experiments."""
    with Job("training_sample", spark, source) as job:
        settings = job.settings
        eligible = job.stays.select(
            "hadm_id", "split", "duration_days", "event_flag_mortality"
        ).dropna()
        sample = sample_with_stratum_cap(
            eligible,
            "hadm_id",
            "split",
            settings.sample_share,
            settings.sample_cap,
            settings.seed,
        )
        sample = checkpoint(sample)
        job.report(sampled_rows=dict(sample.groupBy("split").count().collect()))
        return sample
