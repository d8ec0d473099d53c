"""Exact and fuzzy line-level deduplication using only native DataFrame operations.

A *variant* of a line is the text on either side of a gap, where zero or one characters were deleted. Two lines are
within one edit if and only if they share a variant, including the gap position. All lines that share a variant thus
match the earliest of them, so joining each to that line finds every duplicate without an all-pairs comparison. To
allow more than one edit, the additional gaps are marked in the line beforehand.

Variants are emitted as hashed blocking keys from coarse to fine: deleting half a line, then a block, then a character.
Lines that share a variant also share every coarser one, so only keys shared with another line are refined. This
causes no false negatives and avoids generating one key per character for most lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare.llm.corpus import (
    KEY,
    NON_SPACE,
    document_key,
    pack_row,
    repartition_small_input,
    unpack_row,
)
from aftercare.llm.staging import salted_join, materialize
from aftercare.operators.frames import with_columns_no_pushdown

# Line lengths are rounded down to a multiple of this before halving, so an insertion rarely moves the split point.
_LENGTH_STEP = 16

_LONG_LINE_THRESHOLD = 4096

# Safe as a sentinel because no line can contain a newline.
_GAP_MARKER = "\n"

_MAX_ID = 2**63 - 1


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (0-based) and deduplicated ``text`` per row.

    Lines are split on ``\\n``. A line is removed if any earlier line in the corpus, removed or not, equals it or is
    within a Levenshtein distance of ``max_edits``. Lines shorter than ``min_fuzzy_chars`` require an exact match, and
    blank lines are always kept. Each edit beyond the first multiplies the cost by the line length.

    Lines are ordered by ``doc_id`` (nulls last), then text hash, then line number. Rows with the same id and text are
    treated as one document and get the same result. A null text has no lines and stays null. Other columns are
    ignored, and empty input produces empty output.
    """
    flagged = _flag_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_fuzzy_chars
    )
    removed = coalesce("removed_lines", array())
    n_lines = zeroifnull(array_size("lines")).cast("long").alias("n_lines")
    n_removed = size(removed).cast("long").alias("n_removed")
    text = coalesce("cut_text", "row.text").alias("text")
    return flagged.select(
        "row.doc_id", n_lines, n_removed, removed.alias("removed_lines"), text
    )


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Remove the lines flagged by :func:`find_duplicate_lines`, preserving all rows and columns."""
    return unpack_row(
        _flag_duplicate_lines(docs, max_edits, min_fuzzy_chars), col("cut_text")
    )


def _flag_duplicate_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("The edit bound can't be negative")
    docs = repartition_small_input(docs)
    distinct_lines = _first_occurrences(docs, max_edits, min_fuzzy_chars)
    retained = distinct_lines.join(
        _find_near_duplicates(_find_candidate_lines(distinct_lines, docs), max_edits),
        "id",
        "left_anti",
    )
    retained_by_doc = (
        retained.select("place.*")
        .groupBy(*KEY)
        .agg(collect_list("number").alias("kept"))
    )

    rows = docs.select(pack_row(docs), *document_key()).join(
        retained_by_doc.hint("merge"), KEY, "left"
    )
    rows = rows.withColumn("lines", split("row.text", "\n"))
    non_blank_indices = array_compact(
        transform("lines", lambda line, index: when(line.rlike(NON_SPACE), index))
    )
    rows = rows.withColumn(
        "removed_lines", array_except(non_blank_indices, coalesce("kept", array()))
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return rows.withColumn(
        "cut_text", when(array_size("removed_lines") > 0, deduped_text)
    )


def _first_occurrences(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return each distinct line's ``id``, first position (``place``) and blocking keys, without shuffling text."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("order")
    keyed = docs.select(sort_key, *document_key(), split("text", "\n").alias("lines"))
    line = col("line")
    lines = keyed.select(
        "order", *KEY, posexplode("lines").alias("number", "line")
    ).filter(line.rlike(NON_SPACE))
    blocking_keys = array_distinct(
        flatten(transform(_generate_gap_variants(line, max_edits), _half_blocking_keys))
    )
    hashed = lines.select(
        xxhash64(line).alias("hash"),
        F.hash(line).alias("hash_check"),
        struct("order", *KEY, "number").alias("place"),
        when(
            lit(max_edits > 0) & (length(line) >= min_fuzzy_chars), blocking_keys
        ).alias("halves"),
    )
    distinct_lines = hashed.groupBy("hash", "hash_check").agg(
        F.min("place").alias("place"), first("halves").alias("halves")
    )
    return materialize(
        distinct_lines.select(
            monotonically_increasing_id().alias("id"), "place", "halves"
        )
    )


def _generate_gap_variants(line: Column, max_edits: int) -> Column:
    """Return every variant of ``line`` with up to ``max_edits - 1`` gap markers."""

    def add_gap(text: Column) -> Column:
        # Even codes insert the marker before a character; odd codes replace the character.
        edit_codes = sequence(lit(0), 2 * length(text))
        marked = transform(
            edit_codes,
            lambda code: overlay(
                text, lit(_GAP_MARKER), shiftright(code, 1) + 1, code % 2
            ),
        )
        return array_append(marked, text)

    variants = array(line)
    for _ in range(max_edits - 1):
        variants = array_distinct(flatten(transform(variants, add_gap)))
    return variants


def _half_blocking_keys(text: Column) -> Column:
    """Hash the first and second halves of ``text`` as blocking keys. A single edit leaves at least one unchanged."""

    def hash_halves(n_steps: Column) -> Column:
        half_length = (n_steps * (_LENGTH_STEP // 2)).cast("int")
        return array(
            xxhash64(lit(0), left(text, half_length)),
            xxhash64(lit(1), right(text, half_length)),
        )

    step_counts = sequence(
        *(floor((length(text) + n_inserted) / _LENGTH_STEP) for n_inserted in (0, 1))
    )
    return flatten(transform(step_counts, hash_halves))


def _find_candidate_lines(distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``id``, ``place`` and ``line`` for distinct lines that share a half-line blocking key with another."""
    blocking_keys = distinct_lines.select("id", explode("halves").alias("variant"))
    candidates = distinct_lines.join(
        _filter_shared_variants(blocking_keys), "id", "left_semi"
    ).select("place.*", "id", "place")
    candidates = candidates.groupBy(*KEY).agg(
        collect_list(struct("id", "place")).alias("wanted")
    )
    texts = docs.select(*document_key(), "text").join(candidates.hint("merge"), KEY)
    texts = with_columns_no_pushdown(texts, lines=split("text", "\n"))
    candidate_lines = transform(
        "wanted", lambda x: x.withField("line", get("lines", x.place.number))
    )
    return materialize(texts.select(inline(candidate_lines)).distinct())


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep the rows whose ``variant`` is shared with another line."""
    counts = variants.groupBy("variant").agg(
        count("*").alias("n_rows"), (F.min("id") < F.max("id")).alias("shared")
    )
    return materialize(
        salted_join(
            variants,
            materialize(counts.filter("shared").drop("shared")),
            "variant",
            "id",
        )
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``id`` of each candidate line that is within ``max_edits`` of an earlier one."""
    gap_variants = candidates.select(
        "id",
        "place",
        explode(_generate_gap_variants(col("line"), max_edits)).alias("deleted"),
    )
    # A line of length n has n gap positions if the gap replaces a character, or n + 1 if it is inserted.
    spans = gap_variants.withColumn(
        "places", explode(array(length("deleted"), length("deleted") + 1))
    )
    spans = spans.withColumns({"variant": col("places").cast("long"), "at": lit(0)})
    # Each key hashes the rest of its span, so split very long lines in stages first to limit the cost.
    for _ in range(3):
        spans = _refine_variants(
            spans,
            greatest(ceil(col("places") / 16).cast("int"), lit(_LONG_LINE_THRESHOLD)),
        )
    blocks = _filter_shared_variants(
        _refine_variants(spans, ceil(2 * sqrt("places")).cast("int"))
    )
    variants = _refine_variants(blocks, lit(1)).select("variant", "id", "place", "at")

    earliest_id = min_by("id", "place").alias("earlier")
    groups = (
        variants.groupBy("variant")
        .agg(earliest_id, count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    matches = salted_join(
        variants.drop("place"), materialize(groups), "variant", "id"
    ).filter("id != earlier")
    matches = materialize(matches.groupBy("id", "earlier").agg(F.min("at").alias("at")))
    earlier_lines = candidates.select(
        col("id").alias("earlier"), col("line").alias("other")
    )
    pairs = salted_join(matches, earlier_lines, "earlier", "id").join(candidates, "id")
    return pairs.filter(
        _within_edit_distance(col("line"), col("other"), col("at"), max_edits)
    ).select("id")


def _refine_variants(variants: DataFrame, width: Column) -> DataFrame:
    """Split each deleted span into smaller spans of at most ``width`` gap positions.

    Each row represents a line with the substring ``deleted`` removed. That span starts at offset ``at`` and covers
    ``places`` possible gap positions. ``variant`` is a hash of the remaining text.
    """
    spans = variants.withColumn(
        "skipped", explode(sequence(lit(0), col("places") - 1, width))
    )
    deleted = col("deleted")
    prefix_len = col("skipped")
    n_positions = least(width, col("places") - prefix_len)
    suffix_len = col("places") - prefix_len - n_positions
    return spans.select(
        "id",
        "place",
        xxhash64(
            "variant", prefix_len, left(deleted, prefix_len), right(deleted, suffix_len)
        ).alias("variant"),
        substring(
            deleted, prefix_len + 1, length(deleted) - prefix_len - suffix_len
        ).alias("deleted"),
        n_positions.alias("places"),
        (col("at") + prefix_len).alias("at"),
    )


def _within_edit_distance(
    line: Column, other: Column, gap_pos: Column, max_edits: int
) -> Column:
    """Check that two lines are within ``max_edits``, skipping costly Levenshtein if they differ only at ``gap_pos``."""
    suffix_len = greatest(length(line), length(other)) - gap_pos - 1
    within_one_edit = (left(line, gap_pos) == left(other, gap_pos)) & (
        right(line, suffix_len) == right(other, suffix_len)
    )
    within_one_edit &= F.abs(length(line) - length(other)) <= 1
    return when(within_one_edit, True).otherwise(
        levenshtein(line, other, max_edits) >= 0
    )
