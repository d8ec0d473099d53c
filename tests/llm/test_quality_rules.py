from __future__ import annotations

from aftercare.llm.quality_rules import (
    COUNT_COLUMNS,
    adaptive_thresholds,
    filter_by_rules,
    evaluate_rules,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_dirty_rows,
    make_text,
    with_clashing_columns,
    words,
)
from tests.llm.definitions import compute_repeat_masks, split_words


def counts(text):
    tokens = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeated_words = sum(compute_repeat_masks([tokens], 3)[0])
    base_failed = len(tokens) < 50 or 100 * n_repeated_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def make_markup_text(seed):
    return " ".join(f"<{word}>" for word in words(100, seed))


def test_counts_match_reference_on_dirty_rows(spark):
    half_repeated = f"{make_text(15, 1)} {make_text(30, 2)} {make_text(15, 1)}"
    texts = [
        "a b",
        "a a a a",
        "a b c\n \n \na b c\na b c\r\n#|",
        half_repeated,
        make_text(49, 3),
        make_text(50, 3),
    ]
    rows = make_dirty_rows() + list(enumerate(texts, 30))
    result = evaluate_rules(with_clashing_columns(make_documents(spark, rows)))
    assert to_multiset(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset((row[0], *counts(row[1])) for row in rows)
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_per_source(spark, many_tasks):
    rows = [(doc_id, make_text(100, doc_id), "en", None) for doc_id in range(200)]
    rows += [
        (doc_id, make_markup_text(doc_id), "en", "code") for doc_id in range(200, 240)
    ]
    rows += [
        (300, make_markup_text(300), "en", None),
        (301, make_text(100, 301).upper(), "en", None),
    ]
    # Too few rows for per-source thresholds, so these fall back to language-level, then corpus-level thresholds.
    rows += [
        (302, make_markup_text(302), "en", "rare"),
        (303, make_markup_text(303), None, "rare"),
        (304, make_text(99, 0), None, "rare"),
    ]
    # Duplicates don't skew the thresholds, however many there are.
    rows += [(305, make_markup_text(305), "en", None)] * 400
    docs = with_clashing_columns(make_documents(spark, rows))
    failed_signals = {
        row.doc_id: row.failed_signals
        for row in evaluate_rules(docs).filter("NOT kept").collect()
    }
    assert set(failed_signals) == {300, 301, 302, 303, 305}
    assert failed_signals[301] == ["capitals"] and "symbols" in failed_signals[300]
    assert to_multiset(filter_by_rules(docs)) == to_multiset(
        row for row in docs.collect() if row.doc_id not in failed_signals
    )
    thresholds = {
        (row.lang, row.source): row.symbols.high
        for row in adaptive_thresholds(docs).collect()
    }
    assert thresholds["en", "code"] > 0.25 > thresholds["en", None]


def test_handles_empty_input(spark):
    assert evaluate_rules(make_documents(spark, [])).collect() == []
