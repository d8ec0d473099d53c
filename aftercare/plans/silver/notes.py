"""Silver jobs for discharge notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from aftercare.functions.parsing import as_time
from aftercare.models.word_vectors import embed_notes, learn_word_vectors
from aftercare.operators import notes
from aftercare.plans.job import Job
from aftercare.plans.tables import TableResolver
from aftercare.sources import catalog
from aftercare.sources.lake import Source
from aftercare.sources.parquet import materialise


def silver_notes_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Write each note as lower-case tokens, with de-identification placeholders and stop words removed."""
    with Job("silver_notes_clean", spark, source) as job:
        cleaned_df = notes.drop_empty_notes(
            job.counted("notes_before_cleaning", job.tokenized_notes)
        )
        out_df = job.write(catalog.SILVER_NOTES, cleaned_df)
        job.report(notes_after_cleaning=job.record.row_count)
        return out_df


def note_word_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Train and save word vectors for tokens that meet the minimum frequency in the cleaned notes."""
    with Job("note_word_vectors", spark, source) as job:
        return _write_word_vectors(job, _get_tokenized_corpus(job))


def note_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Write one note embedding per admission, using saved word vectors if available or training new ones."""
    with Job("note_embeddings", spark, source) as job:
        corpus_df = _get_tokenized_corpus(job)
        dimensions = job.settings.notes.dimensions
        vectors_df = job.stored_or(
            catalog.WORD_VECTORS, lambda: _write_word_vectors(job, corpus_df)
        )
        _require_dimensions(vectors_df, "vector", dimensions)
        embeddings_df = job.write(
            catalog.NOTE_EMBEDDINGS, embed_notes(corpus_df, vectors_df, dimensions)
        )
        _require_dimensions(embeddings_df, "embedding", dimensions)
        job.report(
            admissions_with_embedding=job.record.row_count, dimensions=dimensions
        )
        return embeddings_df


def note_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return the notes eligible as model input under each leakage policy."""
    tables = TableResolver(spark, source)
    raw_df = tables.source("discharge_notes")
    timestamped_df = raw_df.select(
        "note_id", "hadm_id", as_time("charttime").alias("charttime")
    )
    return notes.select_eligible_notes(
        timestamped_df, tables.windows, list(notes.ELIGIBILITY_POLICIES), raw_df
    ).select(
        "policy", "note_id", "hadm_id", "charttime", "index_time", "retrospective_only"
    )


def _get_tokenized_corpus(job: Job) -> DataFrame:
    """Load or materialise the cleaned notes so that repeated reads don't rerun tokenization."""
    columns = ["hadm_id", "tokens", "token_count"]
    return job.stored_or(
        catalog.SILVER_NOTES, lambda: materialise(job.clean_notes.select(columns))
    )


def _write_word_vectors(job: Job, corpus_df: DataFrame) -> DataFrame:
    return job.write(
        catalog.WORD_VECTORS,
        learn_word_vectors(corpus_df, job.settings.notes, job.settings.seed),
    )


def _require_dimensions(df: DataFrame, column: str, dimensions: int) -> None:
    if not df.filter(~array_size(column).eqNullSafe(dimensions)).isEmpty():
        raise ValueError(f"Not every saved {column} has {dimensions} dimensions")
