"""The analytical dataset: one row per discharge with features, labels and a temporal split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from aftercare.functions.sql import quoted
from aftercare.operators import eicu
from aftercare.operators.diagnoses import CHAPTER_COLUMNS, CHAPTER_PREFIX
from aftercare.operators.frames import union_all

EMBEDDING_PREFIX = "note_emb_"
LENGTH_OF_STAY = "length_of_stay_days"

VITAL_FEATURES = "sbp_mean sbp_min spo2_mean spo2_min hr_mean hr_max temperature_mean resp_rate_mean".split()
LAB_FEATURES = (
    "creatinine_mean bun_mean sodium_mean potassium_mean wbc_mean hemoglobin_mean platelet_mean "
    "lactate_mean albumin_mean bilirubin_total_mean creatinine_max"
).split()
DIAGNOSIS_FEATURES = [*CHAPTER_COLUMNS, "primary_diagnosis_group"]
CLINICAL_FEATURES = [*VITAL_FEATURES, *LAB_FEATURES, *DIAGNOSIS_FEATURES]
LABEL_COLUMNS = (
    "readmission_time_days readmission_event_30d mortality_time_days mortality_time_months mortality_event_12m"
).split()
GOLD_COLUMNS = [
    *"subject_id hadm_id admittime dischtime index_time".split(),
    *"age gender admission_type insurance marital_status race length_of_stay_days".split(),
    *CLINICAL_FEATURES,
    "discharge_location",
    *LABEL_COLUMNS,
    *"split admityear source_dataset".split(),
]

# Admission columns outside the Gold schema that dashboards and in-hospital models need.
AUXILIARY_COLUMNS = ["ward", "event_flag_mortality"]


def with_features(
    stays: DataFrame, vitals: DataFrame, labs: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Left-join the vital, lab and diagnosis features, each with one row per stay. Missing values are not imputed."""
    for features, columns in (
        (vitals, VITAL_FEATURES),
        (labs, LAB_FEATURES),
        (diagnoses, DIAGNOSIS_FEATURES),
    ):
        stays = stays.join(features.selectExpr("hadm_id", *columns), "hadm_id", "left")
    return stays


def select_gold_columns(
    stays: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project labelled stays and their features onto the Gold schema, followed by any ``extra_columns``."""
    conformed = stays.withColumns(
        {LENGTH_OF_STAY: col("duration_days"), "source_dataset": lit("mimic")}
    )
    return conformed.selectExpr(*GOLD_COLUMNS, *extra_columns)


def build_external_split(unit_stays: DataFrame, min_age: int) -> DataFrame:
    """Build the external test split from adult eICU stays, using Gold column names."""
    return unit_stays.filter(col("age") >= min_age).withColumns(
        {
            "hadm_id": col(eicu.STAY_KEY),
            "split": lit("test_external"),
            "source_dataset": lit("eicu"),
        }
    )


def union_external_stays(
    gold: DataFrame, unit_stays: DataFrame, min_age: int
) -> DataFrame:
    """Union Gold with the external stays. eICU has no post-discharge outcomes, so their labels are null."""
    shared_columns = [
        "hadm_id",
        "age",
        "gender",
        *VITAL_FEATURES,
        "split",
        "source_dataset",
    ]
    return union_all(
        [gold, build_external_split(unit_stays, min_age).selectExpr(*shared_columns)]
    )


def with_embeddings(
    gold: DataFrame, embeddings: DataFrame, dimensions: int
) -> DataFrame:
    """Add ``note_count`` and one column per embedding dimension. Embeddings are null for stays without notes."""
    return gold.join(embeddings, "hadm_id", "left").selectExpr(
        *map(quoted, gold.columns),
        "coalesce(note_count, 0) AS note_count",
        *(
            f"embedding[{index}] AS {EMBEDDING_PREFIX}{index + 1:03d}"
            for index in range(dimensions)
        ),
    )


def pack_feature_columns(gold: DataFrame) -> DataFrame:
    """Pack the flag and embedding columns into ``chapter_flags`` and ``embedding`` arrays for readability."""
    array_names = {CHAPTER_PREFIX: "chapter_flags", EMBEDDING_PREFIX: "embedding"}
    columns_by_output: dict[str, list[str]] = {}
    for name in gold.columns:
        columns_by_output.setdefault(
            array_names.get(name.rstrip("0123456789"), name), []
        ).append(name)
    return gold.selectExpr(
        *(
            (
                f"IF({columns[0]} IS NULL, NULL, array({', '.join(columns)})) AS {output}"
                if output in array_names.values()
                else quoted(output)
            )
            for output, columns in columns_by_output.items()
        )
    )


def check_one_row_per_stay(gold: DataFrame, expected_rows: int) -> None:
    """Raise ``ValueError`` unless ``gold`` has exactly ``expected_rows`` rows, each with a unique ``hadm_id``."""
    row_count, stay_count = gold.agg(count("*"), count_distinct("hadm_id")).first()
    if not row_count == stay_count == expected_rows:
        raise ValueError(
            f"Gold has {row_count} rows for {stay_count} stays, but should have {expected_rows} of each"
        )
