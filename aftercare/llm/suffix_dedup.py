"""Exact substring deduplication with a sparse, distributed suffix array.

1. Each window of the minimum length selects a minimizer as its *anchor*, so equal windows get the same anchor.
   Only suffixes that start at anchors, about one in 75, need sorting, each with as much text on both sides as its
   windows span. Suffixes with a unique prefix are filtered out.
2. Sampled splitters range-partition the suffixes into buckets. A task sorts each bucket by multikey quicksort and
   compares adjacent suffixes. Equal suffixes may span any number of buckets.
3. A match across a bucket boundary is limited to the suffix's common prefix with the bucket's first or last suffix.
   That prefix goes into a second sort, keyed by the preceding text. Anything that reaches a boundary again is a
   prefix of boundary values on both sides. There are few of those, and a third sort matches them.

Every match is found by comparing bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnotnull,
    isnull,
    struct,
    substring,
)

from aftercare.llm import ragged
from aftercare.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    document_key,
    repartition_small_input,
    text_as_bytes,
    total_bytes,
)
from aftercare.llm.ragged import Texts
from aftercare.llm.staging import materialize
from aftercare.llm.suffix_buckets import SortedBucket, PaddedStrings
from aftercare.operators.frames import union_all

# If this much text is fully duplicated, its bucket has about 150,000 suffixes and takes 150 MB to sort.
TEXT_BYTES_PER_BUCKET = 12 << 20

# Longer texts are split into overlapping sections to bound task memory.
SECTION_BYTES = 1 << 17

_SUFFIX_SCHEMA = f"{KEY_SCHEMA}, anchors array<int>, suffix binary, context binary"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open
    byte ranges) and the ``kept`` bytes, which may be cut mid-character. Substrings never span documents. All
    occurrences are removed, so no tie-breaking is needed, and duplicate rows match each other. Null text is treated
    as empty, null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    if min_length < 1:
        raise ValueError("Repeats need at least one byte")
    finder = _RepeatFinder(min_length, lead=max(1, min_length // 4))
    keyed_docs = repartition_small_input(docs).select(
        col("doc_id").cast("long"), text_as_bytes(), *document_key()
    )
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes(docs) // bucket_bytes),
    )

    suffixes = finder.suffixes_in_doubt(keyed_docs.drop("doc_id"))
    span_dfs = []
    for sort_pass in range(3):
        if sort_pass < 2:
            buckets = suffixes.repartitionByRange(n_buckets, "suffix", "key")
        else:
            buckets = suffixes.repartition(
                n_buckets, substring("suffix", 1, finder.lead)
            )
        compare = partial(
            finder.compare_bucket,
            forwards=sort_pass != 1,
            with_boundaries=sort_pass < 2,
        )
        results = materialize(
            buckets.mapInArrow(compare, f"{_SUFFIX_SCHEMA}, start int, end int")
        )
        span_dfs.append(results.filter(isnull("suffix")))
        suffixes = finder.turned_round(results.filter(isnotnull("suffix")))
        n_buckets = -(-suffixes.count() * min_length // bucket_bytes)
        if not n_buckets:
            break

    spans = (
        union_all(span_dfs)
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    schema = f"doc_id long, n_bytes long, n_removed long, removed_spans {ragged.SPANS_SCHEMA}, kept binary"
    return (
        keyed_docs.join(spans.hint("merge"), KEY, "left")
        .drop(*KEY)
        .mapInArrow(_remove_spans, schema)
    )


class _Anchors(NamedTuple):
    """Anchors in a buffer of text sections, each with the byte range covered by the windows that selected it."""

    data: bytes
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sections: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated substrings of ``length`` bytes that extend at least ``lead`` bytes from their anchor."""

    length: int
    lead: int

    def suffixes_in_doubt(self, texts: DataFrame) -> DataFrame:
        prefix_hashes = texts.mapInArrow(
            self._leads, f"{KEY_SCHEMA}, position int, lead long"
        )
        location_aggs = (F.max(name).alias(name) for name in (*KEY, "position"))
        unique_prefixes = (
            prefix_hashes.groupBy("lead")
            .agg(count("*").alias("n"), *location_aggs)
            .filter("n = 1")
        )
        unique_positions = unique_prefixes.groupBy(*KEY).agg(
            collect_list("position").alias("lone")
        )
        return texts.join(unique_positions, KEY, "left").mapInArrow(
            self._suffixes, _SUFFIX_SCHEMA
        )

    def turned_round(self, suffixes: DataFrame) -> DataFrame:
        """Reverse the comparison direction by swapping the context with the bytes after the ``lead``-byte prefix."""
        prefix = substring("suffix", 1, self.lead)
        rest = substring("suffix", self.lead + 1, self.length)
        return suffixes.select(
            *KEY,
            "anchors",
            concat(prefix, "context").alias("suffix"),
            rest.alias("context"),
        )

    def compare_bucket(
        self, batches: Iterator[pa.RecordBatch], forwards: bool, with_boundaries: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans within a bucket and, optionally, the suffixes that may match in other buckets."""
        non_empty_batches = [batch for batch in batches if len(batch)]
        if not non_empty_batches:
            return
        table = pa.Table.from_batches(non_empty_batches)
        schema = pa.schema(
            [
                *zip(table.schema.names, table.schema.types),
                ("start", pa.int32()),
                ("end", pa.int32()),
            ]
        )
        bucket = SortedBucket.of(PaddedStrings.of(table["suffix"]))
        contexts = PaddedStrings.of(table["context"])
        anchors = table["anchors"].combine_chunks()

        def build_batch(rows: np.ndarray, **columns: object) -> pa.RecordBatch:
            columns |= {name: table[name].to_numpy()[rows] for name in KEY}
            arrays = [
                columns.get(field.name, pa.nulls(len(rows), field.type))
                for field in schema
            ]
            return pa.record_batch(arrays, schema=schema)

        suffix_match_len, context_match_len = bucket.reach_of_repeats(
            contexts, self.lead, self.length
        )
        is_repeated = pc.list_value_length(anchors).to_numpy() > 1
        suffix_match_len[is_repeated], context_match_len[is_repeated] = (
            bucket.suffixes.sizes[is_repeated],
            contexts.sizes[is_repeated],
        )
        after, before = (
            (suffix_match_len, context_match_len)
            if forwards
            else (context_match_len + self.lead, suffix_match_len - self.lead)
        )
        rows, positions = ragged.flatten_lists(anchors)
        rows, positions = (
            rows[suffix_match_len[rows] > 0],
            positions[suffix_match_len[rows] > 0],
        )
        starts = positions - before[rows]
        ends = positions + after[rows]
        is_new_span = ragged.run_starts(rows) | (starts > np.roll(ends, 1))
        yield build_batch(
            rows[is_new_span],
            start=starts[is_new_span],
            end=ends[np.roll(is_new_span, -1)],
        )

        if with_boundaries:
            boundary_lcp = bucket.shared_with_boundaries()
            rows = np.flatnonzero(boundary_lcp + contexts.sizes >= self.length)
            pairs = zip(
                bucket.suffixes.prefixes(rows, boundary_lcp[rows]),
                contexts.prefixes(rows, contexts.sizes[rows]),
            )
            # Deduplicate: identical (suffix, context) pairs have already been matched within this bucket.
            row_by_pair = dict(zip(pairs, rows))
            rows = np.fromiter(row_by_pair.values(), np.int64)
            suffix, context = (
                [pair[side] for pair in row_by_pair] for side in range(2)
            )
            yield build_batch(
                rows,
                anchors=pc.list_slice(anchors.take(rows), 0, 1),
                suffix=suffix,
                context=context,
            )

    def _leads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            for anchors in self._anchors(batch):
                columns = {name: batch[name].take(anchors.rows) for name in KEY}
                prefix_hashes = ragged.slice_hashes(
                    anchors.data, anchors.at, anchors.at + self.lead
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        **columns,
                        "position": anchors.positions.astype(np.int32),
                        "lead": prefix_hashes,
                    }
                )

    def _suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            rows, positions = ragged.flatten_lists(batch["lone"])
            for anchors in self._anchors(batch):
                is_candidate = ~np.isin(
                    anchors.rows << 32 | anchors.positions, rows << 32 | positions
                )
                # Repetitive text has many anchors with the same suffix and context. Group them into one row per
                # section, so the output doesn't depend on the order in which a retried task receives its texts.
                groups: dict[tuple[int, int, bytes, bytes], list[int]] = {}
                for offset, start, end, section, row, position in zip(
                    *(field[is_candidate].tolist() for field in anchors[1:])
                ):
                    pair = anchors.data[offset:end], anchors.data[start:offset][::-1]
                    groups.setdefault((section, row, *pair), []).append(position)
                if groups:
                    _, group_rows, suffixes, contexts = zip(*groups)
                    columns = {name: batch[name].take(list(group_rows)) for name in KEY}
                    columns["anchors"] = pa.array(groups.values(), pa.list_(pa.int32()))
                    yield pa.record_batch(
                        {
                            **columns,
                            "suffix": pa.array(suffixes),
                            "context": pa.array(contexts),
                        }
                    )

    def _anchors(self, batch: pa.RecordBatch) -> Iterator[_Anchors]:
        full_texts = batch["text"].to_pylist()
        n_windows = np.maximum(
            np.fromiter(map(len, full_texts), np.int64) - self.length + 1, 0
        )
        n_sections = -(-n_windows // SECTION_BYTES)
        rows = ragged.segment_ids(n_sections)
        offsets = SECTION_BYTES * ragged.concat_ranges(
            np.zeros_like(n_sections), n_sections
        )
        for first, last in ragged.chunk_bounds(
            np.minimum(n_windows[rows] - offsets, SECTION_BYTES), SECTION_BYTES
        ):
            locations = zip(rows[first:last], offsets[first:last])
            texts = Texts.of(
                [
                    full_texts[row][offset : offset + SECTION_BYTES + self.length - 1]
                    for row, offset in locations
                ]
            )
            hashes = ragged.hash_uint64(
                ragged.sliding_uint64(texts.data)
                << np.uint64(8 * max(8 - self.lead, 0))
            )
            minimizers = ragged.find_minimizers(hashes, self.length - self.lead + 1)

            is_run_start = ragged.run_starts(minimizers)
            window_limits = texts.ends - self.length + 1
            is_run_start[texts.starts] = is_run_start[window_limits] = True
            edges = np.flatnonzero(is_run_start)[1:]
            sections = np.searchsorted(texts.starts, edges, side="right") - 1
            runs = np.flatnonzero(edges < window_limits[sections])
            starts = edges[runs]
            ends = edges[runs + 1] - 1 + self.length
            sections = sections[runs]
            positions = (
                minimizers[starts] - texts.starts[sections] + offsets[first + sections]
            )
            yield _Anchors(
                texts.data,
                minimizers[starts],
                starts,
                ends,
                sections,
                rows[first + sections],
                positions,
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.iter_chunks(batches):
        texts, spans = batch["text"].to_pylist(), ragged.to_span_lists(batch["spans"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in doc_spans)
                        for doc_spans in spans
                    ],
                    pa.int64(),
                ),
                "removed_spans": pa.array(spans, ragged.SPANS_TYPE),
                "kept": pa.array(map(ragged.without_spans, texts, spans), pa.binary()),
            }
        )
