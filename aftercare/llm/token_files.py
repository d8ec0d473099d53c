"""ORC storage for token ids, for training jobs that read sequentially, in parallel, or by document id.

A dataset is a directory with two tables. ``tokens`` has one file per shard and one row per document, sorted by
``doc_id`` within and across files. ORC run-length encodes the ids, splits each file into stripes that tasks read
independently, and keeps a row index and a Bloom filter on ``doc_id`` for every thousand documents. ``shards``
has one row per file, with that file's start offset in the global token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, spark_partition_id, xxhash64

from aftercare.llm.corpus import text_as_bytes, total_bytes, use_small_batches
from aftercare.llm.pieces import (
    PIECE_CHUNK_BYTES,
    PieceCache,
    Pieces,
    load_tokenizer,
    read_tokenizer_definition,
)
from aftercare.llm.ragged import (
    iter_chunks,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from aftercare.llm.staging import join_summary

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_rows long, n_tokens long, first_doc_id long, last_doc_id long, start long"

_PIECES_PER_CALL = 200


@dataclass(frozen=True)
class TokenFileLayout:
    """Settings for splitting a dataset into files, stripes and indexed row groups."""

    text_bytes_per_shard: int = 64 << 20
    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each text in full, append ``eos_id``, and write a dataset to ``path``. Fails if one already exists.

    ``tokenizer_path`` is a byte-level BPE file for the ``tokenizers`` library. Null or empty text encodes to just
    ``eos_id``. Every row is written, including duplicates. Null ids sort first, and rows with the same id are
    ordered by text hash. Other columns are ignored, and empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    token_bytes = _token_bytes(definition)
    use_small_batches(spark)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_pieces = PieceCache(_PieceEncoder(definition, token_bytes))
        tokens_written = 0
        for batch in iter_chunks(batches, PIECE_CHUNK_BYTES):
            ids, offsets = _encode_texts(
                batch["text"].to_pylist(), encode_pieces, eos_id
            )
            columns = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    **columns,
                    "token_ids": list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    n_shards = max(
        spark.sparkContext.defaultParallelism,
        -(-total_bytes(docs) // layout.text_bytes_per_shard),
    )
    # Use the input partition id as the last sort key so that duplicates of one row can span several shards.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts = docs.select(
        col("doc_id").cast("long"),
        text_as_bytes(),
        spark_partition_id().alias("origin"),
    )
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokens = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    tokens.write.options(**layout.orc_options()).orc(
        f"{path}/tokens", mode="errorifexists"
    )

    shards = _read_tokens(spark, path).groupBy("shard")
    size_aggs = [count("*").alias("n_rows"), F.sum("n_tokens").alias("n_tokens")]
    shard_index = shards.agg(
        *size_aggs,
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_index.withColumn("start", start).write.orc(
        f"{path}/shards", mode="errorifexists"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

    ``doc_ids``, like any later filter on ``doc_id``, is pushed down to skip stripes and row groups without a match.
    """
    tokens = _read_tokens(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "n_rows", "start")
    )
    start = (col("start") + col("offset")).alias("start")
    return join_summary(tokens, shards, "shard", "offset").select(
        "doc_id", start, "n_tokens", "token_ids"
    )


def ids_checksum(token_ids_col: str) -> Column:
    """Return the unsigned CRC-32 of an array of ids, each encoded as a little-endian unsigned 32-bit integer."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ],
            pa.int64(),
        )

    return checksum(token_ids_col)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_texts(
    texts: list[bytes], encode_pieces: PieceCache[bytes], eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as one flat array, along with each text's offset into it."""
    pieces = Pieces.of(texts)
    encoded = encode_pieces(pieces.distinct)
    sizes = np.fromiter(map(len, encoded), np.int64) // 4
    ids = np.frombuffer(b"".join(encoded), np.int32)[
        concat_ranges(sizes_to_offsets(sizes)[pieces.codes], sizes[pieces.codes])
    ]
    counts = segment_sums(sizes[pieces.codes], pieces.offsets)
    return np.insert(ids, np.cumsum(counts), eos_id), sizes_to_offsets(counts + 1)


def _token_bytes(definition: str) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    tokenizer = load_tokenizer(definition)
    if (
        tokenizer.normalizer is not None
        or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel"
    ):
        raise ValueError(
            "Token files need a byte-level tokenizer that keeps the text as it is"
        )
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


class _PieceEncoder:
    """Encodes text pieces to packed 32-bit ids in batches, since per-call overhead costs as much as encoding a word."""

    def __init__(self, definition: str, token_bytes: np.ndarray) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._token_bytes = token_bytes

    def __call__(self, pieces: list[str]) -> list[bytes]:
        sizes = np.fromiter((len(piece.encode()) for piece in pieces), np.int64)
        # Two pieces can only be concatenated if the result would be split at the same boundary.
        split_points = {*range(0, len(pieces), _PIECES_PER_CALL), len(pieces)}
        for index, piece in enumerate(pieces):
            if piece[0] not in " \n" or piece[-1].isspace():
                split_points |= {index, index + 1}
        batches = (
            ["".join(pieces[start:end])]
            for start, end in pairwise(sorted(split_points))
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes)
        )
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise((4 * bounds).tolist())]
