"""All clinical notes in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from aftercare import Settings
from aftercare.plans.silver import notes
from aftercare.plans.tables import TableResolver
from aftercare.session import create_local_df
from aftercare.settings import NoteSettings
from tests.builders import make_lake, make_note, make_dirty_tables, patient
from tests.comparison import collect_sorted_rows

SMALL_NOTES_SETTINGS = NoteSettings(dimensions=16, min_occurrences=2)


def tokenize_notes(spark, base_dir, texts, settings=None):
    rows = [make_note(str(note_id), 1, text) for note_id, text in enumerate(texts)]
    cleaned_df = notes.silver_notes_clean(
        spark, make_lake(base_dir, settings, discharge_notes=rows)
    )
    return [
        " ".join(tokens)
        for _, tokens in collect_sorted_rows(cleaned_df, "note_id", "tokens")
    ]


def make_corpus_df(spark, texts):
    rows = [(hadm_id, text.split(), len(text.split())) for hadm_id, text in texts]
    return create_local_df(
        spark, rows, "hadm_id bigint, tokens array<string>, token_count int"
    )


def test_notes_are_cleaned_and_tokenized(spark, tmp_path):
    texts = [
        "Seen[**Dr\r\nX**]by the PATIENT's nurse: 5 mg, 10mg daily [**a**] x-ray x-ray",
        "costs $1 \\ [**never closed [** Übelkeit 発熱",
        "[**only a placeholder**] and the",
        None,
        "word " * 60_000 + "end",
    ]
    assert tokenize_notes(spark, tmp_path, texts) == [
        "seen s nurse 5 10mg x ray x ray",
        "costs 1 never closed übelkeit 発熱",
        "word " * 60_000 + "end",
    ]


def test_stop_words_are_configurable(spark, tmp_path):
    settings = Settings(
        notes=NoteSettings(general_stop_words=[], medical_stop_words=["fever"])
    )
    assert tokenize_notes(spark, tmp_path, ["The patient has a fever"], settings) == [
        "the patient has a"
    ]


def test_lowercasing_is_locale_independent(spark, tmp_path):
    text = "ILIK İLAÇ ΟΔΟΣ"
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert tokenize_notes(spark, tmp_path, [text]) == ["ilik i laç οδος"]
    finally:
        locale.setDefault(original_locale)


def test_note_embeddings_mean_pool_saved_word_vectors(spark, tmp_path):
    lake = make_lake(
        tmp_path, Settings(notes=SMALL_NOTES_SETTINGS), **make_dirty_tables()
    )
    vectors = dict(
        collect_sorted_rows(notes.note_word_vectors(spark, lake), "token", "vector")
    )
    expected = defaultdict(list)
    for hadm_id, tokens in collect_sorted_rows(
        TableResolver(spark, lake).clean_notes.dropna(subset="hadm_id"),
        "hadm_id",
        "tokens",
    ):
        expected[hadm_id].append(
            np.mean([vectors.get(token, np.zeros(16)) for token in tokens], axis=0)
        )
    embeddings = dict(
        collect_sorted_rows(notes.note_embeddings(spark, lake), "hadm_id", "embedding")
    )
    assert embeddings.keys() == expected.keys()
    for hadm_id, embedding in embeddings.items():
        np.testing.assert_allclose(
            embedding, np.mean(expected[hadm_id], axis=0), atol=1e-12
        )


def test_embeddings_are_zero_when_vocabulary_is_empty(spark, tmp_path):
    lake = make_lake(
        tmp_path,
        Settings(notes=SMALL_NOTES_SETTINGS),
        discharge_notes=[make_note("1", 1, "every word once")],
    )
    assert collect_sorted_rows(notes.note_embeddings(spark, lake)) == [
        (1, 1, 3, [0] * 16)
    ]
