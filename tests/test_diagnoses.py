from __future__ import annotations

from aftercare.operators.diagnoses import clean_diagnoses, diagnosis_features
from aftercare.session import create_local_df
from tests.comparison import collect_sorted_rows


def clean_diagnosis_rows(spark, rows):
    schema = "subject_id bigint, hadm_id bigint, seq_num string, icd_code string, icd_version string"
    return clean_diagnoses(create_local_df(spark, [(1, *row) for row in rows], schema))


def test_icd_chapter_ranges_include_boundaries_and_exclude_gaps(spark):
    expected_chapters = {
        "A00": 1,
        "B99.9": 1,
        "D49": 2,
        "D4A": None,
        "D50": 3,
        "O9A": 15,
        "T89": None,
        "U07": None,
        "I2": None,
    }
    rows = [(1, "2", f" {code.lower()} ", "10") for code in expected_chapters]
    assert (
        dict(
            collect_sorted_rows(
                clean_diagnosis_rows(spark, rows), "icd_code", "icd_chapter"
            )
        )
        == expected_chapters
    )


def test_features_deduplicate_codes_and_exclude_icd9_from_chapters(spark):
    rows = [
        (1, "1", "J189", "10"),
        (1, "1", "I214", "10"),
        (1, "2", "i214", "10"),
        (2, "1", "E8497", "9"),
        (3, "1", "V707", "9"),
        (3, "1", "V707", "10"),
        (4, "1", "", "10"),
    ]
    features_df = diagnosis_features(clean_diagnosis_rows(spark, rows))
    columns = "hadm_id primary_icd_code primary_diagnosis_group icd10_chap_09 code_count chapter_count".split()
    assert collect_sorted_rows(features_df, *columns) == [
        (1, "I214", "09", 1, 2, 2),
        (2, "E8497", None, 0, 1, 0),
        (3, "V707", "20", 0, 1, 1),
        (4, None, None, 0, 0, 0),
    ]
