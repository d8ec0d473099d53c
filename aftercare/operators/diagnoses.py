"""Billed diagnosis codes and the per-admission features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    struct,
    substring,
    when,
)

from aftercare.functions.clinical import ICD10_CHAPTERS, icd10_chapter
from aftercare.functions.parsing import as_label, as_whole

CHAPTER_PREFIX = "icd10_chap_"
CHAPTER_COLUMNS = [
    f"{CHAPTER_PREFIX}{chapter:02d}" for chapter in range(1, len(ICD10_CHAPTERS) + 1)
]


def clean_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Normalise diagnosis codes, identify primary codes and map ICD-10 codes to chapters, keeping every row.

    ICD-9 codes get a null chapter: some of them start with E or V and would map to the wrong one.
    """
    typed = diagnoses.select(
        "subject_id",
        "hadm_id",
        as_whole("seq_num").alias("seq_num"),
        as_whole("icd_version").alias("icd_version"),
        as_label("icd_code").alias("icd_code"),
    )
    return typed.withColumn("icd_prefix", substring("icd_code", 1, 3)).withColumns(
        {
            "primary_icd_code": when(col("seq_num") == 1, col("icd_code")),
            "icd_chapter": when(col("icd_version") == 10, icd10_chapter("icd_prefix")),
        }
    )


def diagnosis_features(diagnoses: DataFrame) -> DataFrame:
    """Aggregate cleaned ``diagnoses`` per admission into primary diagnosis, chapter flags and comorbidity counts.

    If an admission has several primary codes, use the lowest, preferring a row that has a chapter.
    """
    sort_key = struct(
        "primary_icd_code", isnull("icd_chapter").alias("unmapped"), "icd_chapter"
    )
    # min() over structs requires a sort-based aggregation, so filter to primary codes first.
    primary_codes = (
        diagnoses.filter("primary_icd_code IS NOT NULL")
        .groupBy("hadm_id")
        .agg(F.min(sort_key).alias("first"))
    )
    per_admission = diagnoses.groupBy("hadm_id").agg(
        # Pack the chapter flags into one integer bitmask to reduce shuffle size.
        expr("coalesce(bit_or(shiftleft(1, icd_chapter - 1)), 0) AS chapters"),
        count_distinct("icd_code").alias("codes"),
    )
    return per_admission.join(primary_codes, "hadm_id", "left").selectExpr(
        "hadm_id",
        "first.primary_icd_code",
        "lpad(string(first.icd_chapter), 2, '0') AS primary_diagnosis_group",
        *(
            f"int(getbit(chapters, {bit})) AS {name}"
            for bit, name in enumerate(CHAPTER_COLUMNS)
        ),
        "int(codes) AS code_count",
        "bit_count(chapters) AS chapter_count",
    )
