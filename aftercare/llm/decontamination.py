"""Finding passages of benchmark items in training documents, and taking them out.

The items' words form one generalised suffix automaton. Each document is streamed through it in its own task,
keeping track of the longest run of words that also occurs in some item. The corpus is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit, struct

from aftercare.llm import ragged
from aftercare.llm.corpus import (
    pack_row,
    repartition_small_input,
    text_as_bytes,
    unpack_row,
    use_small_batches,
)
from aftercare.llm.ragged import Texts, Words
from aftercare.llm.staging import materialize
from aftercare.operators.ordered import with_running_totals

# A word is a run of digits, a-z and characters beyond ASCII, after A-Z have been lowered.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_BYTES = bytes(bool(_WORD.match(bytes([byte]))) for byte in range(256))

_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, hit_spans {ragged.SPANS_SCHEMA}, item_ids array<string>, "
    "contaminated boolean, cut_text binary"
)


@dataclass(frozen=True)
class ContaminationRule:
    """What counts as a benchmark passage, and how much of it a document may hold."""

    # So many consecutive words of an item are a window. A shorter item is one window.
    window: int = 13
    # A document with this percentage of its words inside windows is contaminated, and loses all of those words.
    coverage_percent: int = 5
    # Any other document loses only the runs of hit words that are at least this long.
    span_words: int = 13
    # The most item text in one automaton, which every task holds. More is searched in further passes.
    automaton_bytes: int = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """One row for each row of ``docs``, searched for the windows of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a window), ``longest_match`` (words in a row that an item
    has too), ``hit_spans`` (half-open ranges of word numbers), ``item_ids`` (sorted as strings), ``contaminated`` and
    ``text`` without the spans that exceed the rule's limits.

    A null text has no words, in either table. Items that share an id count once, and one without an id hits words
    but isn't listed. Documents are searched on their own, so null ids and repeated rows are carried along. Other
    columns are ignored. An empty benchmark hits nothing, and no documents give no rows.
    """
    found = _find_benchmark_matches(docs.select("doc_id", "text"), benchmark, rule)
    text = coalesce(col("found.cut_text").cast("string"), "row.text").alias("text")
    return found.select("row.doc_id", "found.*", text).drop("cut_text")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """``docs`` without contaminated documents, and without long benchmark passages in the others.

    All columns stay, whatever their names, and ``n_chars`` follows a text that was cut. Odd rows are treated as in
    :func:`find_contamination`.
    """
    clean = _find_benchmark_matches(docs, benchmark, rule).filter(
        ~col("found.contaminated")
    )
    return unpack_row(clean, col("found.cut_text").cast("string"))


class SuffixAutomaton:
    """Recognises every run of words in any of some items (Blumer et al., 1987), and knows which runs are windows."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [0], [0]
        coded = [
            (item_id, words) for item_id, text in items if (words := self._coded(text))
        ]
        for _, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # By state and length, the items that have that run of words as a window.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, words in coded:
            self._mark_windows(item_id, words, min(window, len(words)))
        # By state, the first state along its suffix links that has windows, itself included.
        self._next_windows = [0] * len(self._link)
        for state in sorted(range(len(self._link)), key=self._longest.__getitem__):
            self._next_windows[state] = (
                state
                if state in self._windows
                else self._next_windows[self._link[state]]
            )

    def scan(
        self, positions: Sequence[int], words: Sequence[int]
    ) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The longest match, the spans of windows, and their items, given a text's words from the vocabulary."""
        moves = self._moves
        link = self._link
        longest = self._longest
        next_windows = self._next_windows
        state = matched = best = end = 0
        spans, windows = [], set()
        for position, word in zip(positions, words):
            if position != end:
                state = matched = 0
            while word not in moves[state]:
                state = link[state]
                matched = longest[state]
            state, matched, end = moves[state][word], matched + 1, position + 1
            if matched > best:
                best = matched
            suffix = next_windows[state]
            while suffix:
                for length in self._windows[suffix]:
                    if length <= matched:
                        spans.append((end - length, end))
                        windows.add((suffix, length))
                suffix = next_windows[link[suffix]]
        return (
            best,
            spans,
            set().union(*(self._windows[state][length] for state, length in windows))
            - {None},
        )

    def _coded(self, text: bytes) -> list[int]:
        return [
            self.vocabulary.setdefault(word, len(self.vocabulary))
            for word in _WORD.findall(bytes(text).lower())
        ]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new = self._add_state(self._longest[last] + 1, 0, {})
        state = last
        while word not in self._moves[state]:
            self._moves[state][word] = new
            state = self._link[state]
        if self._moves[state][word] != new:
            self._link[new] = self._exact_successor(state, word)
        return new

    def _exact_successor(self, state: int, word: int) -> int:
        """The state whose longest run is that of ``state`` followed by ``word``, split off if there is none yet."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, longest: int, link: int, moves: dict[int, int]) -> int:
        self._longest.append(longest)
        self._link.append(link)
        self._moves.append(moves)
        return len(self._moves) - 1

    def _mark_windows(self, item_id: str | None, words: list[int], length: int) -> None:
        state = 0
        for count, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if count >= length:
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Each document as a struct ``row``, beside a struct ``found`` of what all parts of the benchmark hit in it."""
    use_small_batches(docs.sparkSession)
    nothing = lit(None).cast(f"struct<{_MATCHES_SCHEMA}>")
    frame = repartition_small_input(docs).select(pack_row(docs), nothing.alias("found"))
    for number, items in enumerate(_chunk_benchmark(benchmark, rule.automaton_bytes)):
        frame = materialize(frame) if number else frame
        frame = frame.withColumn(
            "found", _accumulate_matches(SuffixAutomaton(items, rule.window), rule)
        )
    return frame


def _chunk_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """The items in lists of ``part_bytes`` and at most one item more."""
    items = benchmark.select(col("item_id").cast("string"), text_as_bytes())
    items = items.withColumn("size", F.length("text")).filter("size > 0")
    if (items.agg(F.sum("size")).first()[0] or 0) <= part_bytes:
        yield items.drop("size").collect()
        return
    placed = with_running_totals(
        items.distinct().withColumn("all", lit(0)),
        ["all"],
        ["item_id", "text"],
        ["size"],
    )
    placed = materialize(
        placed.select(
            "item_id", "text", floor(col("size_before") / part_bytes).alias("part")
        )
    )
    for (part,) in placed.select("part").distinct().collect():
        yield placed.filter(col("part") == part).drop("part").collect()


def _accumulate_matches(automaton: SuffixAutomaton, rule: ContaminationRule) -> Column:
    """The column ``found`` with the hits of one more automaton added."""

    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ragged.iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), 4 * ragged.CHUNK_BYTES
        ):
            yield _search_batch(batch, automaton, rule).to_struct_array()

    text = coalesce("row.text", lit("")).cast("binary").alias("text")
    # As a deterministic function it would be copied into a filter on its result, and run twice.
    return search.asNondeterministic()(
        struct(text, "found.longest_match", "found.hit_spans", "found.item_ids")
    )


def _search_batch(
    batch: pa.RecordBatch, automaton: SuffixAutomaton, rule: ContaminationRule
) -> pa.RecordBatch:
    texts = Texts.of(batch["text"].to_pylist())
    lowered = texts.lower()
    words = lowered.words(_WORD_BYTES)
    longest = batch["longest_match"].fill_null(0).to_pylist()
    spans = ragged.to_span_lists(batch["hit_spans"])
    item_ids = batch["item_ids"].to_pylist()
    for row, known in enumerate(_lookup_words(lowered, words, automaton.vocabulary)):
        matched, hit, items = automaton.scan(*known)
        longest[row], spans[row] = max(longest[row], matched), ragged.merge_spans(
            spans[row] + hit
        )
        item_ids[row] = sorted(items.union(item_ids[row] or ()))

    n_words = np.diff(words.offsets)
    n_hit = np.array(
        [sum(end - start for start, end in own) for own in spans], np.int64
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= rule.coverage_percent * n_words)
    cut_texts = []
    for row, own in enumerate(spans):
        removed = [
            (start, end)
            for start, end in own
            if contaminated[row] or end - start >= rule.span_words
        ]
        cut_texts.append(
            ragged.remove_word_spans(texts, words, row, removed) if removed else None
        )
    return pa.record_batch(
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "longest_match": pa.array(longest, pa.int64()),
            "hit_spans": pa.array(spans, ragged.SPANS_TYPE),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "contaminated": contaminated,
            "cut_text": pa.array(cut_texts, pa.binary()),
        }
    )


def _lookup_words(
    texts: Texts, words: Words, vocabulary: dict[bytes, int]
) -> Iterator[tuple[list[int], list[int]]]:
    """For each text, the positions and the codes of its words that are in ``vocabulary``."""
    edges = np.append(np.column_stack([words.starts, words.ends]), len(texts.data))
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(texts.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
    coded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = np.array([vocabulary.get(word, -1) for word in distinct], np.int64)[
        coded.indices.to_numpy()
    ]
    known = np.flatnonzero(codes >= 0)
    for origin, (first, last) in zip(
        words.offsets, pairwise(np.searchsorted(known, words.offsets))
    ):
        yield (known[first:last] - origin).tolist(), codes[known[first:last]].tolist()
