"""Vectorised BPE token counting.

Each task stores its distinct pre-tokens as one ragged array of symbols. Every iteration merges the lowest-ranked
pair in each pre-token and drops the pre-tokens that have no mergeable pair. The final symbols are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from aftercare.llm.corpus import (
    repartition_small_input,
    text_as_bytes,
    text_or_empty,
    use_small_batches,
)
from aftercare.llm.pieces import (
    PIECE_CHUNK_BYTES,
    PieceCache,
    Pieces,
    load_tokenizer,
    read_tokenizer_definition,
)
from aftercare.llm.ragged import iter_chunks, sizes_to_offsets, run_starts, segment_sums

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row, replacing any existing columns with those names.

    ``tokenizer_path`` is a BPE file for the ``tokenizers`` library. Counts match that library's, with no truncation,
    no BOS or EOS token, and each special token counted as one. Null text is treated as empty. Rows are counted
    independently and without a shuffle, so duplicates are preserved, nulls in other columns have no effect, and
    empty input gives empty output.
    """
    use_small_batches(docs.sparkSession)
    config = json.loads(read_tokenizer_definition(tokenizer_path))
    merges = MergeTable.of(config["model"])
    pre_tokenizer_json = json.dumps(
        config
        | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_piece_tokens = PieceCache(
            _PieceCounter(load_tokenizer(pre_tokenizer_json), special_tokens, merges)
        )
        for texts in iter_chunks(batches, PIECE_CHUNK_BYTES):
            pieces = Pieces.of(texts.to_pylist())
            counts = np.array(count_piece_tokens(pieces.distinct), np.int64)
            yield pa.array(segment_sums(counts[pieces.codes], pieces.offsets))

    size_columns = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "n_tokens": n_tokens(text_as_bytes()),
    }
    return (
        repartition_small_input(docs)
        .withColumns(size_columns)
        .withColumn("over_limit", col("n_tokens") > limit)
    )


@dataclass(frozen=True)
class MergeTable:
    """A BPE model stored as NumPy lookup arrays."""

    # Symbol ids of non-final and final characters in a pre-token, indexed by code point; -1 if out of vocabulary.
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    # Mergeable pairs in ascending order, and their ranks.
    pairs: np.ndarray
    ranks: np.ndarray
    # Symbol id produced by each merge, indexed by rank.
    products: np.ndarray

    @classmethod
    def of(cls, model: dict[str, Any]) -> MergeTable:
        for option in (
            "continuing_subword_prefix",
            "unk_token",
            "byte_fallback",
            "ignore_merges",
        ):
            if model.get(option):
                raise ValueError(f"BPE models with {option} are not supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        # Merging all occurrences of a pair at once is only correct if no merge enables a lower-ranked one.
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                "The merges aren't in the order in which training finds them"
            )
        rank_by_pair = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs, ranks = zip(
            *sorted(rank_by_pair.items()), (np.iinfo(np.int64).max, _NO_MERGE)
        )
        max_code_point = max(
            ord(token[0])
            for token in vocabulary
            if len(token.removesuffix(suffix)) == 1
        )
        characters = list(map(chr, range(max_code_point + 2)))
        return cls(
            np.array([vocabulary.get(character, -1) for character in characters]),
            np.array(
                [vocabulary.get(character + suffix, -1) for character in characters]
            ),
            np.array(pairs),
            np.array(ranks, np.int32),
            np.array([vocabulary[left + right] for left, right in merges], np.int64),
        )

    def surviving_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each non-empty pre-token after applying all merges."""
        symbols, counts = self._symbols(pre_tokens)
        active = np.flatnonzero(counts)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            sizes = counts[active]
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks != _NO_MERGE, sizes)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )

            symbols[merge_positions] = self.products[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            active = active[min_ranks != _NO_MERGE]
            counts[active] = segment_sums(keep_mask, offsets)[min_ranks != _NO_MERGE]
            new_positions = np.cumsum(keep_mask)[merge_positions] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            for left in (new_positions - 1, new_positions):
                ranks[left] = self._rank(
                    symbols[left], symbols.take(left + 1, mode="wrap")
                )
        return counts

    def _symbols(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            "".join(pre_tokens).encode("utf-32-le"), "<u4"
        ).clip(max=len(self.inner_symbols) - 1)
        offsets = sizes_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        symbols = self.inner_symbols[code_points]
        last = offsets[1:] - 1
        symbols[last] = self.final_symbols[code_points[last]]
        return symbols[symbols >= 0], segment_sums(symbols >= 0, offsets)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions, as in ``aaaa``, starting from the left."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(index * run_starts(positions - index))
    return positions[(index - run_start) % 2 == 0]


class _PieceCounter:
    """Counts the tokens in each text piece. The tokenizer is only used for normalisation and pre-tokenisation."""

    def __init__(
        self, tokenizer: Any, special_tokens: list[str], merges: MergeTable
    ) -> None:
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._merges = merges

    def __call__(self, pieces: list[str]) -> list[int]:
        pre_tokens, offsets, special_counts = [], [0], []
        for piece in pieces:
            parts = self._specials.split(piece)
            for part in parts:
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenise(self._normalise(part))
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        return (
            segment_sums(self._merges.surviving_symbols(pre_tokens), np.array(offsets))
            + special_counts
        ).tolist()
