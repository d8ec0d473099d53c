"""Document quality and toxicity scoring with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other only its metadata. Both are first trained on the labelled
documents. In each round they score the whole corpus on Spark, and each one's high-confidence predictions on unlabelled
documents become pseudo-labels for the other. Each view is calibrated on out-of-fold scores, so every label is used for
both training and calibration, and the calibrated views are then combined. Models are fitted on a sample whose size is
bounded by :class:`CoTrainingConfig`; all other steps run on the full corpus.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, when, xxhash64

from aftercare.llm import ragged
from aftercare.llm.corpus import (
    NON_SPACE,
    pack_row,
    repartition_small_input,
    unpack_row,
    use_small_batches,
)
from aftercare.llm.document_views import (
    FEATURES_SCHEMA,
    VIEWS,
    ContentClassifier,
    DesignMatrix,
    DocumentFeatures,
    MetadataClassifier,
    sigmoid,
    view_inputs,
)
from aftercare.llm.staging import materialize
from aftercare.models.documents import from_document, to_document
from aftercare.operators.frames import union_all

# Prediction targets, each with the default probability used when its labels don't include both classes.
TARGETS = {"quality": 1.0, "toxic": 0.0}

SCORE_COLUMNS = [
    f"{target}_{part}" for part, target in product(("score", *VIEWS), TARGETS)
]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training parameters and filtering thresholds for the classifiers."""

    # Maximum number of labelled training documents, sampled by text hash.
    max_labelled: int = 4000
    exchanges: int = 2
    # Maximum number of pseudo-labels one view generates for the other, per round, target and class.
    max_pseudo_labels: int = 100
    # Minimum calibrated probability for a prediction to become a pseudo-label.
    confidence: float = 0.95
    # Number of stratified folds. The final models are calibrated on all folds; the intermediate models, which only
    # select pseudo-labels, are calibrated on the first.
    folds: int = 4
    min_quality: float = 0.5
    max_toxicity: float = 0.5

    def __post_init__(self) -> None:
        if self.folds < 2 or self.exchanges < 0:
            raise ValueError(
                "Co-training needs at least two folds, and a number of exchanges that isn't negative"
            )


@dataclass(frozen=True)
class TwoViewModel:
    """Content and metadata classifiers for one target, with their Platt scaling parameters and ensemble weights."""

    content: ContentClassifier
    metadata: MetadataClassifier
    offsets: np.ndarray
    slopes: np.ndarray
    intercept: float
    view_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: DocumentFeatures,
        labels: np.ndarray,
        pseudo_labels: list[np.ndarray],
        folds: np.ndarray,
    ) -> TwoViewModel:
        """Fit on the ground-truth ``labels`` and each view's ``pseudo_labels``, where -1 means unlabelled.

        Each fold is scored by classifiers trained without it; -1 in ``folds`` means no fold. A class's only example
        is never held out.
        """
        is_only_example = np.bincount(labels + 1)[labels + 1] == 1

        def fit_views(
            held_out: np.ndarray,
        ) -> tuple[ContentClassifier, MetadataClassifier]:
            content_labels, metadata_labels = (
                np.maximum(
                    np.where(held_out & ~is_only_example, -1, labels), view_labels
                )
                for view_labels in pseudo_labels
            )
            return ContentClassifier.fit(
                features, content_labels
            ), MetadataClassifier.fit(features, metadata_labels)

        scores, has_fold = np.zeros((len(labels), len(VIEWS))), folds >= 0
        for fold_mask in (folds == fold for fold in np.unique(folds[has_fold])):
            scores[fold_mask] = np.column_stack(
                [
                    classifier.score(features)[fold_mask]
                    for classifier in fit_views(fold_mask)
                ]
            )
        scores, calibration_labels = scores[has_fold], labels[has_fold]
        platt_params = [
            DesignMatrix(view_scores[:, None]).fit(calibration_labels)
            for view_scores in scores.T
        ]
        offsets, slopes = np.array(
            [(offset, slope) for offset, (slope,), _ in platt_params]
        ).T
        intercept, view_weights, _ = DesignMatrix(offsets + slopes * scores).fit(
            calibration_labels
        )
        return cls(
            *fit_views(np.zeros(len(labels), bool)),
            offsets,
            slopes,
            intercept,
            view_weights,
        )

    def probabilities(self, features: DocumentFeatures) -> np.ndarray:
        """Return an array with three rows: the combined, content and metadata probabilities."""
        scores = np.column_stack(
            [self.content.score(features), self.metadata.score(features)]
        )
        view_logits = self.offsets + self.slopes * scores
        return sigmoid(
            np.vstack([self.intercept + view_logits @ self.view_weights, view_logits.T])
        )


Models = dict[str, TwoViewModel]


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``quality_score``, ``toxic_score`` and the per-view probabilities for each row.

    ``docs`` also needs ``lang`` and ``source``, where null is treated as its own category. ``labels`` has ``doc_id``
    and 0/1 columns ``quality`` and ``toxic``. Null labels and labels without a matching document are ignored, and
    conflicting labels for a text resolve to the worst. A target without both classes rejects nothing. Null or blank
    text has quality 0. Thresholds are inclusive. Null ids and duplicate rows are scored normally, other columns are
    ignored, and empty input produces empty output. Results are deterministic.
    """
    classified = _classify_documents(
        docs, col("doc_id"), co_train(docs, labels, config), config
    )
    return classified.select("doc_id", "kept", *SCORE_COLUMNS)


def filter_by_classifier(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the rows that pass :func:`classify_quality`, preserving all columns regardless of name."""
    return unpack_row(
        _classify_documents(
            docs, pack_row(docs), co_train(docs, labels, config), config
        ).filter("kept")
    )


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> Models:
    """Train a model for each target whose labels include both classes."""
    use_small_batches(docs.sparkSession)
    non_blank = repartition_small_input(docs).filter(col("text").rlike(NON_SPACE))
    examples = non_blank.select(
        "doc_id", xxhash64("text").alias("draw"), view_inputs().alias("inputs")
    )
    label_cols = (
        when(col(target).isin(0, 1), col(target).cast("int")).alias(target)
        for target in TARGETS
    )
    labelled = (
        examples.drop("inputs")
        .join(labels.select("doc_id", *label_cols).distinct(), "doc_id")
        .groupBy("draw")
    )
    labelled = labelled.agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    labelled = materialize(labelled.dropna(how="all", subset=list(TARGETS)))

    sample = _sample_with_features(
        labelled.orderBy("draw").limit(config.max_labelled), examples
    )
    labelled_keys = labelled.select("draw")
    for _ in range(config.exchanges):
        if not (models := _fit(sample, config.folds, scored_folds=1)):
            return models
        scored = examples.select("draw", _predict_scores(models, col("inputs"))).select(
            "draw", "scores.*"
        )
        unlabelled = materialize(
            scored.distinct().join(labelled_keys, "draw", "left_anti")
        )
        pseudo_labels = materialize(_generate_pseudo_labels(unlabelled, models, config))
        sample = union_all([sample, _sample_with_features(pseudo_labels, examples)])
        labelled_keys = labelled_keys.union(pseudo_labels.select("draw"))
    return _fit(sample, config.folds, scored_folds=config.folds)


def _classify_documents(
    docs: DataFrame, passthrough_col: Column, models: Models, config: CoTrainingConfig
) -> DataFrame:
    has_words = col("text").rlike(NON_SPACE).alias("has_words")
    scored = (
        repartition_small_input(docs)
        .select(passthrough_col, has_words, _predict_scores(models, view_inputs()))
        .select("*", "scores.*")
    )
    quality = when(col("has_words"), col("quality_score")).otherwise(0.0)
    meets_thresholds = (quality >= config.min_quality) & (
        col("toxic_score") <= config.max_toxicity
    )
    return scored.withColumns({"quality_score": quality, "kept": meets_thresholds})


def _generate_pseudo_labels(
    unlabelled: DataFrame, models: Models, config: CoTrainingConfig
) -> DataFrame:
    """Return each teacher view's high-confidence predictions as labels in the student view's column.

    The student's largest errors would be the most informative, but are also where the teacher tends to be wrong.
    Texts are therefore sampled by hash, excluding those where the student confidently predicts the opposite class.
    """
    label_dfs = []
    for target, (teacher, student), label in product(
        models, (VIEWS, VIEWS[::-1]), (0, 1)
    ):
        teacher_error, student_error = (
            F.abs(col(f"{target}_{view}") - label) for view in (teacher, student)
        )
        confident = unlabelled.filter(
            (teacher_error <= 1 - config.confidence)
            & (student_error < config.confidence)
        )
        selected = (
            confident.select("draw").orderBy("draw").limit(config.max_pseudo_labels)
        )
        label_dfs.append(selected.withColumn(f"{target}_{student}", lit(label)))
    pseudo_labels = union_all(label_dfs)
    return pseudo_labels.groupBy("draw").agg(
        *(F.max(name).alias(name) for name in pseudo_labels.columns[1:])
    )


def _sample_with_features(selected: DataFrame, examples: DataFrame) -> DataFrame:
    """Extract features for the bounded set of ``selected`` texts, deduplicated to one row per text."""
    matched = examples.join(broadcast(selected.select("draw")), "draw", "left_semi")
    texts = (
        matched.groupBy("draw")
        .agg(F.min("inputs").alias("inputs"))
        .join(broadcast(selected), "draw")
    )
    features = _map_document_features(
        DocumentFeatures.to_arrow, FEATURES_SCHEMA, col("inputs")
    )
    return materialize(texts.withColumn("features", features).drop("inputs"))


def _fit(sample: DataFrame, n_folds: int, scored_folds: int) -> Models:
    """Fit on the bounded ``sample`` in a single task, so only the model weights are collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            for target, model in _fit_targets(
                pa.Table.from_batches(all_batches), n_folds, scored_folds
            ).items():
                yield pa.record_batch(
                    {"target": [target], "model": [pickle.dumps(to_document(model))]}
                )

    fitted = (
        sample.coalesce(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "target string, model binary")
    )
    return {
        target: from_document(TwoViewModel, pickle.loads(model))
        for target, model in fitted.collect()
    }


def _fit_targets(sample: pa.Table, n_folds: int, scored_folds: int) -> Models:
    def get_labels(name: str) -> np.ndarray:
        column = (
            sample[name]
            if name in sample.column_names
            else pa.nulls(len(sample), pa.int32())
        )
        return column.fill_null(-1).to_numpy().astype(np.int8)

    trainable_targets = [
        target for target in TARGETS if {0, 1} <= set(get_labels(target))
    ]
    if not trainable_targets:
        return {}
    features = DocumentFeatures.from_arrow(sample["features"].combine_chunks())
    models = {}
    for target in trainable_targets:
        labels, folds = get_labels(target), np.full(len(sample), -1)
        for class_indices in (np.flatnonzero(labels == label) for label in (0, 1)):
            folds[class_indices] = np.arange(len(class_indices)) % n_folds
        pseudo_labels = [get_labels(f"{target}_{view}") for view in VIEWS]
        models[target] = TwoViewModel.fit(
            features, labels, pseudo_labels, np.where(folds < scored_folds, folds, -1)
        )
    return models


def _predict_scores(models: Models, inputs: Column) -> Column:
    def score_batch(features: DocumentFeatures) -> pa.StructArray:
        columns = {}
        for target, default in TARGETS.items():
            default_scores = np.full((3, len(features.layout)), default)
            probabilities = (
                models[target].probabilities(features)
                if target in models
                else default_scores
            )
            columns |= {
                f"{target}_{part}": row
                for part, row in zip(("score", *VIEWS), probabilities.round(9))
            }
        return pa.StructArray.from_arrays(
            [columns[name] for name in SCORE_COLUMNS], SCORE_COLUMNS
        )

    return _map_document_features(
        score_batch, ", ".join(f"{name} double" for name in SCORE_COLUMNS), inputs
    ).alias("scores")


def _map_document_features(
    compute: Callable[[DocumentFeatures], pa.StructArray], schema: str, inputs: Column
) -> Column:
    @arrow_udf(schema)
    def map_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ragged.iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), 2 * ragged.CHUNK_BYTES
        ):
            yield compute(DocumentFeatures.of_documents(batch))

    # Mark the UDF nondeterministic so Spark doesn't inline it into a filter on its result and evaluate it twice.
    return map_features.asNondeterministic()(inputs)
