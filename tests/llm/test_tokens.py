"""Test token counts and token files against full-text encoding with the tokenizers library."""

from __future__ import annotations

import json
import random
import struct
import zlib
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from aftercare.llm.pieces import get_tokenizer_path
from aftercare.llm.token_counts import count_tokens
from aftercare.llm.token_files import (
    TokenFileLayout,
    ids_checksum,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
)

# Fragments for generating random text. The code points are whitespace variants and a combining accent.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00'.!7aAseéßİΣ日😀",
    *map(chr, (0x85, 0xA0, 0x301, 0x1680, 0x180E, 0x2003, 0x2028, 0x205F, 0x3000)),
    *(
        "  ",
        " ",
        "\n\n",
        "'ll",
        "the",
        "aaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
    ),
]


def make_random_text_rows(num_rows):
    rng = random.Random(0)
    return [
        (100 + i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for i in range(num_rows)
    ]


def make_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def round_trip_token_files(spark, rows, output_dir, layout=TokenFileLayout()):
    docs = with_clashing_columns(make_documents(spark, rows))
    write_token_files(
        docs, str(output_dir), get_tokenizer_path("byte_bpe_50k.json"), 0, layout
    )
    return read_token_files(spark, str(output_dir))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_count_tokens_handles_dirty_and_random_rows(spark, name):
    rows = make_dirty_rows() + make_random_text_rows(3000)
    encode = make_encoder(name)
    counts_df = count_tokens(
        with_clashing_columns(make_documents(spark, rows)),
        get_tokenizer_path(name),
        limit=10,
    )
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "kept")
    ) == to_multiset(
        (
            row[0],
            len((row[1] or "").encode()),
            count := len(encode(row[1])),
            count > 10,
            "extra",
        )
        for row in rows
    )


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_rejects_tokenizer_with_whitespace_stripping_special_tokens(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["added_tokens"][0]["rstrip"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="text around it"):
        count_tokens(make_documents(spark, []), str(tmp_path / "other.json"))


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = make_random_text_rows(3000) + make_dirty_rows()
    encode = make_encoder("byte_bpe_50k.json")
    stored_rows = (
        round_trip_token_files(spark, rows, tmp_path)
        .withColumn("crc", ids_checksum("token_ids"))
        .orderBy("start")
        .collect()
    )
    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == to_multiset((row[0], [*encode(row[1]), 0]) for row in rows)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    offset = 0
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (offset, len(row.token_ids))
        assert row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.token_ids))
        offset += row.n_tokens


def test_orc_layout_supports_data_skipping_on_lookup(spark, tmp_path):
    rows = [
        (2 * i, make_text(12, i))
        for i in range(2500 * spark.sparkContext.defaultParallelism)
    ]
    round_trip_token_files(spark, rows, tmp_path, TokenFileLayout(stripe_bytes=20_000))
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert max(file.nstripes for file in files) > 1
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(500) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can exclude it.
    assert count_scanned_rows(501) == 0
    (matched_row,) = read_token_files(spark, str(tmp_path), [500, 501]).collect()
    assert matched_row.token_ids == [
        *make_encoder("byte_bpe_50k.json")(rows[250][1]),
        0,
    ]


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(spark, tmp_path):
    assert round_trip_token_files(spark, [], tmp_path).collect() == []
    with pytest.raises(AnalysisException):
        round_trip_token_files(spark, [(1, "text")], tmp_path)
