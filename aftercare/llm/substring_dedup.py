"""Word-level substring deduplication, using probes that double in length on each pass.

A window can only be a duplicate if all of its substrings are. Each window therefore selects a short probe (its
minimizer), so identical windows select the same probe and adjacent windows usually share one. Windows with a unique
probe are pruned. The remaining probes are doubled in length and counted again, until they span the whole window or no
candidates remain.

Only the first pass scans the full corpus; later passes read just the remaining candidate segments. Probes are counted
with an aggregation and never used as a join key, so frequent probes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
)

from aftercare.llm import ragged
from aftercare.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    document_key,
    repartition_small_input,
    text_as_bytes,
)
from aftercare.llm.ragged import Texts, Words
from aftercare.llm.staging import materialize

_SEGMENT_KEY = ["stretch", "key_check"]


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 35, initial_probe_size: int = 9
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of
    word indices) and the remaining ``text``. Words are split on ASCII whitespace and compared without normalization,
    using 96-bit fingerprints. All occurrences are removed, including those in duplicate rows, so no tie-breaking is
    needed. Null text is treated as empty, null ids are passed through, other columns are ignored, and empty input
    produces empty output.
    """
    if min(window_size, initial_probe_size) < 1:
        raise ValueError("Windows and probes need at least one word")
    keyed = repartition_small_input(docs).select(
        col("doc_id").cast("long"), text_as_bytes(), *document_key()
    )
    probe_sizes = [min(initial_probe_size, window_size)]
    segments = materialize(
        _find_candidate_runs(
            keyed.select(*KEY, lit(0).alias("start"), "text"), probe_sizes, window_size
        )
    )
    while probe_sizes[-1] < window_size and not segments.isEmpty():
        probe_sizes = [*probe_sizes, min(2 * probe_sizes[-1], window_size)]
        segments = materialize(
            _find_candidate_runs(segments.drop("end"), probe_sizes, window_size)
        )

    spans = segments.groupBy(*KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    schema = f"doc_id long, n_words long, n_removed long, removed_spans {ragged.SPANS_SCHEMA}, text binary"
    # Force a sort-merge join: spans compress so well that Spark would broadcast many times its size threshold.
    cleaned = (
        keyed.join(spans.hint("merge"), KEY, "left")
        .drop(*KEY)
        .mapInArrow(_remove_spans, schema)
    )
    return cleaned.withColumn("text", col("text").cast("string"))


class _Windows(NamedTuple):
    """All sliding windows in a batch of texts. Positions are word indices across the whole batch."""

    texts: Texts
    words: Words
    word_hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    probes: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, probe_sizes: Sequence[int], window_size: int
    ) -> _Windows:
        texts = Texts.of(batch["text"].to_pylist())
        words = texts.words()
        hashes = ragged.slice_hashes(texts.data, words.starts, words.ends)
        n_windows = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
        starts = ragged.concat_ranges(words.offsets[:-1], n_windows)
        probes = ragged.find_minimizers(
            ragged.window_hashes(hashes, probe_sizes[0]),
            window_size - probe_sizes[0] + 1,
        )[starts]
        # Extend each probe to the right if it still fits in its window, and otherwise to the left.
        for size, next_size in pairwise(probe_sizes):
            probes = np.where(
                probes + next_size <= starts + window_size,
                probes,
                np.maximum(starts, probes + size - next_size),
            )
        return cls(texts, words, hashes, ragged.segment_ids(n_windows), starts, probes)


def _find_candidate_runs(
    segments: DataFrame, probe_sizes: Sequence[int], window_size: int
) -> DataFrame:
    """Find runs of windows in ``segments`` whose probe, extended through ``probe_sizes``, occurs more than once."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            windows = _Windows.of(batch, probe_sizes, window_size)
            row_by_pos = np.full(len(windows.word_hashes), -1)
            row_by_pos[windows.probes] = windows.rows
            pos = np.flatnonzero(row_by_pos >= 0)
            hashes, checksums = (
                ragged.window_hashes(windows.word_hashes, probe_sizes[-1], seed)[pos]
                for seed in (1, 2)
            )
            columns = {name: batch[name].take(row_by_pos[pos]) for name in _SEGMENT_KEY}
            columns["position"] = (pos - windows.words.offsets[row_by_pos[pos]]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "probe": hashes.view(np.int64),
                    "probe_check": checksums.astype(np.int32),
                    **columns,
                }
            )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            yield _extract_candidate_runs(
                batch,
                _Windows.of(batch, probe_sizes, window_size),
                window_size,
                probe_sizes[-1] < window_size,
            )

    keyed = segments.withColumn("stretch", xxhash64("key", "start"))
    probes = keyed.mapInArrow(
        emit_probes,
        "probe long, probe_check int, stretch long, key_check int, position int",
    )
    location_cols = (F.max(name).alias(name) for name in (*_SEGMENT_KEY, "position"))
    unique_probes = (
        probes.groupBy("probe", "probe_check")
        .agg(count("*").alias("n"), *location_cols)
        .filter("n = 1")
    )
    pruned_positions = unique_probes.groupBy(*_SEGMENT_KEY).agg(
        collect_list("position").alias("lone")
    )
    return keyed.join(pruned_positions, _SEGMENT_KEY, "left").mapInArrow(
        emit_runs, f"{KEY_SCHEMA}, start int, end int, text binary"
    )


def _extract_candidate_runs(
    batch: pa.RecordBatch, windows: _Windows, window_size: int, include_text: bool
) -> pa.RecordBatch:
    words = windows.words
    rows, positions = ragged.flatten_lists(batch["lone"])
    is_repeated = np.ones(len(words.starts), bool)
    is_repeated[words.offsets[rows] + positions] = False
    starts, rows = (
        windows.starts[is_repeated[windows.probes]],
        windows.rows[is_repeated[windows.probes]],
    )

    is_run_start = ragged.run_starts(
        starts - np.arange(len(starts))
    ) | ragged.run_starts(rows)
    rows, first, end = (
        rows[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + window_size,
    )
    shift = batch["start"].to_numpy()[rows] - words.offsets[rows]
    columns = {name: batch[name].take(rows) for name in KEY}
    columns |= {
        "start": (first + shift).astype(np.int32),
        "end": (end + shift).astype(np.int32),
    }
    text_ends = words.ends[end - 1] if include_text else words.starts[first]
    return pa.record_batch(
        {
            **columns,
            "text": ragged.slice_bytes(
                windows.texts.data, words.starts[first], text_ends
            ),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.iter_chunks(batches):
        texts, spans_by_row = Texts.of(batch["text"].to_pylist()), ragged.to_span_lists(
            batch["spans"]
        )
        words = texts.words()
        cleaned_texts = [
            ragged.remove_word_spans(texts, words, row, spans)
            for row, spans in enumerate(spans_by_row)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in spans)
                        for spans in spans_by_row
                    ],
                    pa.int64(),
                ),
                "removed_spans": pa.array(spans_by_row, ragged.SPANS_TYPE),
                "text": pa.array(cleaned_texts, pa.binary()),
            }
        )
