"""Feature extraction and classifiers for two separate views of a document: content and metadata."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct

from aftercare.llm import ragged
from aftercare.llm.corpus import text_as_bytes
from aftercare.llm.ragged import Texts, Words

VIEWS = ("content", "metadata")
FEATURES_SCHEMA = (
    "terms array<int>, strengths array<float>, layout array<double>, tags array<int>"
)

TERM_BITS = 21
N_TAGS = 4096

# Document provenance columns.
_TAG_COLUMNS = ("source", "lang")
_STEM_BYTES, _ENDING_BYTES = (4, 5, 6, 7, 8), 2
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"",
    "!#$%&()*+-/<=>@[\\]^_`{|}~",
)

# Minimum term-label G statistic for feature selection. A term must also occur in more than one document.
_MIN_ASSOCIATION = 6.6
_MAX_TERMS = 1000

# Smoothing constant added to word-count denominators, so one word in a short text isn't overweighted.
_SHORT_TEXT_WORD_COUNT = 50


def view_inputs() -> Column:
    """Build the input struct for :meth:`DocumentFeatures.of_documents`."""
    tags = F.array(
        *(pmod(F.hash(lit(name), name), lit(N_TAGS)) for name in _TAG_COLUMNS)
    )
    return struct(text_as_bytes(), tags.alias("tags"))


class DocumentFeatures(NamedTuple):
    """Content and metadata features for a batch of documents.

    The content view holds hashed ``terms`` (words, prefixes and suffixes) and their log-scaled term frequencies in
    ``strengths``. The metadata view has no lexical features: ``tags`` holds the hashed source and language, and
    ``layout`` holds length, line count, character-class and word repetition statistics.
    """

    term_offsets: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray
    layout: np.ndarray
    tags: np.ndarray

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> DocumentFeatures:
        docs = batch["text"].to_pylist()
        texts = Texts.of(docs).lower()
        words = texts.words()
        hashes = ragged.slice_hashes(texts.data, words.starts, words.ends)
        n_words = np.diff(words.offsets)
        rows, terms, counts = _count_terms(texts, words, hashes)
        log_tf = np.log1p(
            100 * counts / (n_words[rows] + _SHORT_TEXT_WORD_COUNT), dtype=np.float32
        )
        tags = batch["tags"].flatten().to_numpy().reshape(len(docs), -1)
        offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
        return cls(
            offsets,
            terms,
            log_tf,
            _compute_layout_features(docs, hashes, words.offsets),
            tags,
        )

    @classmethod
    def from_arrow(cls, features: pa.StructArray) -> DocumentFeatures:
        terms, log_tf, *dense = features.flatten()
        matrices = (
            array.flatten().to_numpy().reshape(len(array), -1) for array in dense
        )
        offsets = ragged.sizes_to_offsets(terms.value_lengths().to_numpy())
        return cls(
            offsets, terms.flatten().to_numpy(), log_tf.flatten().to_numpy(), *matrices
        )

    def to_arrow(self) -> pa.StructArray:
        rows = np.arange(len(self.layout) + 1)
        sparse = (
            ragged.list_array(array, self.term_offsets)
            for array in (self.terms, self.strengths)
        )
        dense = (
            ragged.list_array(matrix.ravel(), rows * matrix.shape[1])
            for matrix in (self.layout, self.tags)
        )
        return pa.StructArray.from_arrays([*sparse, *dense], self._fields[1:])

    def only(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select ``terms`` as a sparse COO matrix: row indices, indices into ``terms`` and log-scaled frequencies."""
        term_lookup = np.zeros(1 << TERM_BITS, np.int16)
        term_lookup[terms] = 1 + np.arange(len(terms))
        selected_idx = np.flatnonzero(term_lookup[self.terms])
        rows = ragged.segment_ids(
            np.diff(np.searchsorted(selected_idx, self.term_offsets))
        )
        return (
            rows,
            term_lookup[self.terms[selected_idx]].astype(np.int64) - 1,
            self.strengths[selected_idx],
        )


def _count_terms(
    texts: Texts, words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed terms per document, returning row indices, terms and counts."""
    blocks = ragged.sliding_uint64(texts.data)
    word_lengths = words.ends - words.starts
    rows = ragged.segment_ids(np.diff(words.offsets)) << TERM_BITS

    def hash_affixes(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        eligible_idx = np.flatnonzero(word_lengths >= size)
        return rows[eligible_idx], ragged.combine(
            blocks[starts[eligible_idx]] & np.uint64(256**size - 1), size
        )

    term_groups = [
        (rows, hashes),
        hash_affixes(words.ends - _ENDING_BYTES, _ENDING_BYTES),
    ]
    term_groups += [hash_affixes(words.starts, size) for size in _STEM_BYTES]
    keys = np.concatenate(
        [
            row | (hashed >> np.uint64(64 - TERM_BITS)).view(np.int64)
            for row, hashed in term_groups
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> TERM_BITS, (keys % (1 << TERM_BITS)).astype(np.int32), counts


def _compute_layout_features(
    docs: Sequence[bytes], word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    def count_chars(characters: str) -> np.ndarray:
        return sizes - [len(doc.translate(None, characters.encode())) for doc in docs]

    sizes = np.fromiter(map(len, docs), np.int64)
    n_words = np.diff(word_offsets)
    is_repeated_word = ~ragged.run_starts(word_hashes) & ~ragged.run_starts(
        ragged.segment_ids(n_words)
    )
    ratios = [
        count_chars(characters) / (sizes + 1) for characters in _CHARACTER_CLASSES
    ]
    ratios.append(
        ragged.segment_sums(is_repeated_word, word_offsets)
        / (n_words + _SHORT_TEXT_WORD_COUNT)
    )
    return np.column_stack(
        [*map(np.log1p, (sizes, count_chars("\n"), sizes / (n_words + 1))), *ratios]
    )


@dataclass(frozen=True)
class ContentClassifier:
    """Logistic regression on terms associated with the label, each scaled by its naive Bayes log-count ratio.

    The scaling (Wang and Manning, 2012) lets the model learn rare but predictive terms from a few examples. Counts
    are weighted by log-scaled term frequency, so incidental words in a few long documents don't dominate.
    """

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: DocumentFeatures, labels: np.ndarray) -> ContentClassifier:
        """Fit the classifier on binary ``labels`` (0 or 1). Rows labelled -1 are ignored."""
        doc_freq = np.zeros(1 << TERM_BITS, np.int32)
        counts = np.zeros((2, 1 << TERM_BITS), np.float32)
        for label, class_counts in enumerate(counts):
            class_mask = np.repeat(labels == label, np.diff(features.term_offsets))
            class_terms = features.terms[class_mask]
            np.add.at(doc_freq, class_terms, np.int32(1))
            np.add.at(class_counts, class_terms, features.strengths[class_mask])
        totals = counts.sum(axis=1, keepdims=True, dtype=float)
        terms = np.flatnonzero(doc_freq > 1)
        class_shares = totals / totals.sum()
        counts = counts[:, terms] * (doc_freq.sum() / totals.sum())
        pmi = np.log(
            np.where(counts > 0, counts / (class_shares * counts.sum(axis=0)), 1)
        )
        g_statistic = 2 * (counts * pmi).sum(axis=0)
        log_counts = np.log(counts / class_shares + 1)
        top_idx = np.argsort(-g_statistic, kind="stable")[
            : min(_MAX_TERMS, (g_statistic >= _MIN_ASSOCIATION).sum())
        ]
        terms = terms[top_idx]
        ratios = (log_counts[1] - log_counts[0])[top_idx]

        intercept, _, weights = DesignMatrix(
            np.empty((len(labels), 0)), *features.only(terms), ratios
        ).fit(labels)
        return cls(terms, weights, intercept)

    def score(self, features: DocumentFeatures) -> np.ndarray:
        rows, columns, log_tf = features.only(self.terms)
        return (
            np.bincount(rows, self.weights[columns] * log_tf, len(features.layout))
            + self.intercept
        )


@dataclass(frozen=True)
class MetadataClassifier:
    """Logistic regression on layout features and hashed tags."""

    intercept: float
    layout_weights: np.ndarray
    tag_weights: np.ndarray

    @classmethod
    def fit(cls, features: DocumentFeatures, labels: np.ndarray) -> MetadataClassifier:
        rows = np.repeat(np.arange(len(labels)), features.tags.shape[1])
        design = DesignMatrix(
            features.layout,
            rows,
            features.tags.ravel(),
            np.ones(len(rows)),
            np.full(N_TAGS, 0.3),
        )
        return cls(*design.fit(labels))

    def score(self, features: DocumentFeatures) -> np.ndarray:
        return (
            features.layout @ self.layout_weights
            + self.tag_weights[features.tags].sum(axis=1)
            + self.intercept
        )


class DesignMatrix(NamedTuple):
    """Logistic regression inputs: a ``dense`` matrix and a sparse COO matrix (``rows``, ``columns``, ``values``).

    Weights are L2-regularised as if dense columns were standardised and sparse ones multiplied by their ``scales``.
    """

    dense: np.ndarray
    rows: np.ndarray = np.empty(0, np.int64)
    columns: np.ndarray = np.empty(0, np.int64)
    values: np.ndarray = np.empty(0)
    scales: np.ndarray = np.empty(0)

    def fit(
        self, labels: np.ndarray, l2_penalty: float = 0.3
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Fit with L-BFGS and return the intercept, dense weights and sparse weights. The loss ignores label -1."""
        mean = self.dense.mean(axis=0)
        std = np.maximum(self.dense.std(axis=0), 1e-3)
        dense = np.column_stack([np.ones(len(labels)), (self.dense - mean) / std])
        n_dense, is_labelled = dense.shape[1], labels >= 0

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sparse = (weights[n_dense:] * self.scales)[self.columns] * self.values
            logits = dense @ weights[:n_dense] + np.bincount(
                self.rows, sparse, len(labels)
            )
            errors = (sigmoid(logits) - labels) * is_labelled
            sparse_grad = (
                np.bincount(
                    self.columns, errors[self.rows] * self.values, len(self.scales)
                )
                * self.scales
            )
            loss = (
                np.logaddexp(0, logits) - labels * logits
            ) @ is_labelled + l2_penalty / 2 * weights @ weights
            return (
                loss,
                np.concatenate([errors @ dense, sparse_grad]) + l2_penalty * weights,
            )

        weights = _minimise(objective, np.zeros(n_dense + len(self.scales)))
        dense_weights = weights[1:n_dense] / std
        return (
            weights[0] - dense_weights @ mean,
            dense_weights,
            weights[n_dense:] * self.scales,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
    memory: int = 10,
) -> np.ndarray:
    loss, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-5 * (1 + loss):
            break
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 4
        history = [*history[1 - memory :], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x
