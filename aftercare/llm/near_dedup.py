"""Near-duplicate document clustering with one-permutation MinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are deduplicated first, so later stages see one row per distinct set.
2. Each set's signature is split into bands, and matching bands form LSH buckets.
3. A bucket's candidate edges form a star centred on its smallest id: one edge per member rather than per pair. Each
   edge is verified against the full shingle sets.
4. Two members may be similar to each other but not to the centre. If a bucket's members aren't yet known to be
   connected, each one outside its largest group is also used as a centre. These comparisons run in tiles of bounded
   size, which emit only edges that merge groups. Buckets too large for one tile are first pruned of members with too
   many unique shingles to match any other. No bucket is capped or skipped.
5. Connected components are computed from the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from aftercare.llm import ragged
from aftercare.llm.components import connected_components
from aftercare.llm.corpus import (
    pack_row,
    repartition_small_input,
    text_as_bytes,
    unpack_row,
    use_small_batches,
)
from aftercare.llm.shingles import ShingleSets, probe_orders
from aftercare.llm.staging import salted_join, materialize

Counts = TypeVar("Counts", np.ndarray, Column)

# Rows with a null id get a surrogate id of at least this value.
FIRST_SURROGATE_ID = 2**62

_LINK_SCHEMA = "node long, centre long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity for two shingle sets to match.
    percent: int = 80
    # With these defaults, the false-negative rate is 1 in 200,000 at exactly 80% and 1 in 100 million at 85%.
    bands: int = 40
    bins_per_band: int = 6
    # Approximate number of shingles on each side of a tile (centres and members).
    tile_shingles: int = 100_000

    def holds(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the component) and ``kept`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a single shingle,
    and null or blank text matches nothing. Rows that share an id form one graph node. A row with a null id gets a
    text-derived surrogate id of at least :data:`FIRST_SURROGATE_ID`, so duplicates with regular ids take precedence.
    Other columns are ignored, and empty input produces empty output.
    """
    signatures, components = _find_components(docs, similarity)
    component = coalesce("component", "node")
    is_canonical = (col("node") == component).alias("kept")
    return signatures.join(components, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns regardless of name.

    The row with the smallest id is kept, with ties broken by the lowest row hash.
    """
    _, components = _find_components(docs, similarity)
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(xxhash64(to_json("row")))
    )
    deduped_by_id = (
        docs.select(pack_row(docs), _node_id())
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unpack_row(deduped_by_id.join(components, "node", "left_anti"))


def _node_id() -> Column:
    surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + FIRST_SURROGATE_ID
    return coalesce(col("doc_id").cast("long"), surrogate_id).alias("node")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    use_small_batches(docs.sparkSession)
    texts = repartition_small_input(docs).select(
        col("doc_id").cast("long"), _node_id(), text_as_bytes()
    )
    schema = "doc_id long, node long, n_shingles long, fingerprint struct<a: long, b: long>, buckets array<long>"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, similarity=similarity), schema)
    )

    non_blank = signatures.filter("n_shingles > 0")
    first_values = (first(name).alias(name) for name in ("n_shingles", "buckets"))
    by_fingerprint = non_blank.groupBy("fingerprint")
    distinct_sets = materialize(
        by_fingerprint.agg(
            F.min("node").alias("node"), count("*").alias("n_rows"), *first_values
        )
    )
    canonical_nodes = distinct_sets.filter("n_rows > 1").select(
        "fingerprint", col("node").alias("centre"), "n_rows"
    )
    exact_matches = salted_join(
        non_blank.select("fingerprint", "node"), canonical_nodes, "fingerprint", "node"
    )

    star_edges = _build_star_edges(distinct_sets)
    candidate_nodes = star_edges.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    texts = materialize(
        texts.drop("doc_id")
        .join(candidate_nodes.hint("merge"), "node", "left_semi")
        .distinct()
    )
    verified_edges = materialize(
        _verify_edges(star_edges.select("node", "centre").distinct(), texts, similarity)
    )
    missing_edges = materialize(
        _find_missing_links(star_edges, verified_edges, texts, similarity)
    )
    return signatures, connected_components(
        verified_edges.union(missing_edges).union(
            materialize(exact_matches.select("node", "centre"))
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    probes = probe_orders(similarity.bands * similarity.bins_per_band)
    bands = similarity.bands
    for batch in ragged.iter_chunks(batches, 2 * ragged.CHUNK_BYTES):
        sets = ShingleSets.of(batch["text"].to_pylist(), similarity.shingle_words)
        bins = np.hsplit(sets.signatures(probes), similarity.bins_per_band)
        buckets = reduce(ragged.combine, bins, np.arange(bands, dtype=np.uint64)).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "node": batch["node"],
                "n_shingles": sets.sizes,
                "fingerprint": pa.StructArray.from_arrays(
                    [sets.fingerprints(1), sets.fingerprints(2)], ["a", "b"]
                ),
                "buckets": ragged.list_array(
                    buckets.ravel(), bands * np.arange(len(batch) + 1)
                ),
            }
        )


def _build_star_edges(distinct_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles`` and ``centre`` for each bucket member except the centre."""
    members = distinct_sets.select(
        explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("n_rows")
    )
    return materialize(
        salted_join(
            members, materialize(centres.filter("n_rows > 1")), "bucket", "node"
        ).filter("node != centre")
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            encoded = pa.concat_arrays(
                [batch["text"], batch["centre_text"]]
            ).dictionary_encode()
            sets = ShingleSets.of(
                encoded.dictionary.to_pylist(), similarity.shingle_words
            )
            nodes, centres = encoded.indices.to_numpy().reshape(2, -1)
            overlaps = np.fromiter(map(sets.overlap, nodes, centres), np.int64)
            is_similar = similarity.holds(
                overlaps, sets.sizes[nodes], sets.sizes[centres]
            )
            yield batch.select(["node", "centre"]).filter(is_similar)

    centre_texts = texts.select(
        col("node").alias("centre"), col("text").alias("centre_text")
    )
    return (
        salted_join(edges, centre_texts, "centre", "node")
        .join(texts, "node")
        .mapInArrow(verify_batches, _LINK_SCHEMA)
    )


def _find_missing_links(
    star_edges: DataFrame,
    verified_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that connect all similar bucket members that ``verified_edges`` may have left disconnected."""
    node_groups = verified_edges.groupBy("node").agg(F.min("centre").alias("group"))
    members = (
        star_edges.drop("centre")
        .join(node_groups, "node", "left")
        .withColumn("group", coalesce("group", "node"))
    )
    unresolved = _find_unresolved_buckets(members, similarity)
    is_oversized = col("columns") > 1
    if not unresolved.filter(is_oversized).isEmpty():
        members = materialize(
            salted_join(
                members,
                unresolved.select("bucket", "columns", "n_rows"),
                "bucket",
                "node",
            )
        )
        isolated_nodes = _find_isolated_nodes(
            texts.join(members.filter(is_oversized), "node", "left_semi"), similarity
        )
        members = members.filter(~is_oversized).unionByName(
            members.filter(is_oversized).join(isolated_nodes, "node", "left_anti")
        )
        members = materialize(members.drop("columns"))
        unresolved = _find_unresolved_buckets(members, similarity)

    def make_tile(row: Column, column: Column, is_centre: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_centre).alias("is_centre")
        )

    node_row, node_column = (
        pmod(xxhash64("node"), col(count_col)) for count_col in ("rows", "columns")
    )
    member_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: make_tile(row, node_column, False),
    )
    centre_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: make_tile(node_row, column, True),
    )
    tiles = when(col("group") == col("largest"), member_tiles).otherwise(
        concat(member_tiles, centre_tiles)
    )
    tile_assignments = salted_join(members, unresolved, "bucket", "node").select(
        "bucket", "node", "group", inline(tiles)
    )

    def link_tile(table: pa.Table) -> pa.Table:
        return _link_tile(table.sort_by("node"), similarity)

    return (
        tile_assignments.join(texts, "node")
        .groupBy("bucket", "row", "column")
        .applyInArrow(link_tile, _LINK_SCHEMA)
    )


def _find_unresolved_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return multi-group buckets with their ``largest`` group and tile grid size (``rows`` and ``columns``)."""
    groups = members.groupBy("bucket", "group").agg(
        F.sum("n_shingles").alias("shingles"),
        count("*").alias("n_rows"),
        *(bit_xor(xxhash64(lit(salt), "node")).alias(salt) for salt in "ab"),
    )

    def count_tiles(n_shingles: Column) -> Column:
        return least(ceil(n_shingles / similarity.tile_shingles), F.sum("n_rows"))

    buckets = groups.groupBy("bucket").agg(
        F.max(struct("shingles", "group")).group.alias("largest"),
        count_tiles(F.sum("shingles")).alias("columns"),
        count_tiles(F.sum("shingles") - F.max("shingles")).alias("rows"),
        F.sum("n_rows").alias("n_rows"),
        struct(bit_xor("a"), bit_xor("b")).alias("membership"),
    )
    # Similar documents collide in many bands, so deduplicate buckets that have the same members.
    return materialize(
        buckets.filter(col("rows") > 0)
        .dropDuplicates(["membership"])
        .drop("membership")
    )


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other ``texts`` combined to reach the similarity threshold.

    This covers most documents that land in the same bucket only because of a common passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.iter_chunks(batches):
            sets = ShingleSets.of(batch["text"].to_pylist(), similarity.shingle_words)
            rows = (
                batch.drop_columns("text")
                .append_column("size", sets.sizes)
                .take(ragged.segment_ids(sets.sizes))
            )
            yield rows.append_column("shingle", sets.hashes.view(np.int64))

    with_counts = texts.select(
        "node", "text", count("*").over(Window.partitionBy("node")).alias("n_texts")
    )
    node_cols = ["node", "n_texts", "size"]
    by_shingle = with_counts.mapInArrow(
        explode_shingles, "node long, n_texts long, size long, shingle long"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        count("*").alias("n"), *(F.max(name).alias(name) for name in node_cols)
    ).filter("n = 1")
    n_shared = col("size") - col("count")
    below_threshold = ~similarity.holds(n_shared, col("size"), n_shared)
    return (
        unique_shingles.filter("n_texts = 1")
        .groupBy(*node_cols)
        .count()
        .filter(below_threshold)
        .select("node")
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Emit one edge from each centre to every other group with a similar member, merging groups after each centre."""
    encoded = tile["text"].combine_chunks().dictionary_encode()
    sets = ShingleSets.of(encoded.dictionary.to_pylist(), similarity.shingle_words)
    set_indices = encoded.indices.to_numpy()
    _, shingle_ids, frequency = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    sizes = sets.sizes[set_indices]
    starts = sets.offsets[set_indices]
    # Upper bound on overlap: the number of a set's shingles that also appear in another set in the tile.
    max_overlap = ragged.segment_sums(frequency[shingle_ids] > 1, sets.offsets)[
        set_indices
    ]
    nodes, groups, is_centre = (
        tile[name].to_numpy().copy() for name in ("node", "group", "is_centre")
    )

    edges = [np.empty((2, 0), np.int64)]
    for centre in np.flatnonzero(
        is_centre & similarity.holds(max_overlap, sizes, max_overlap)
    ):
        can_match = similarity.holds(
            np.minimum(max_overlap, max_overlap[centre]), sizes, sizes[centre]
        )
        candidates = np.flatnonzero(can_match & ~is_centre & (groups != groups[centre]))
        in_centre = np.zeros(len(frequency), bool)
        in_centre[shingle_ids[starts[centre] : starts[centre] + sizes[centre]]] = True
        is_shared = in_centre[
            shingle_ids[ragged.concat_ranges(starts[candidates], sizes[candidates])]
        ]
        overlaps = ragged.segment_sums(
            is_shared, ragged.sizes_to_offsets(sizes[candidates])
        )
        matches = candidates[
            similarity.holds(overlaps, sizes[candidates], sizes[centre])
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        edges.append(
            np.stack(
                [
                    nodes[matches[first_indices]],
                    np.full(len(first_indices), nodes[centre]),
                ]
            )
        )
        groups[np.isin(groups, matched_groups)] = groups[centre]
    return pa.table(list(np.hstack(edges)), ["node", "centre"])
