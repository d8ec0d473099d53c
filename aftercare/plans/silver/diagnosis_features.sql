-- Each admission's primary diagnosis, chapter flags and comorbidity counts.
-- uses: silver_diagnoses
WITH per_admission AS (
    SELECT
        hadm_id, min(primary_icd_code) AS primary_icd_code, count(DISTINCT icd_code) AS codes,
        list_distinct(list(icd_chapter)) AS chapters
    FROM silver_diagnoses GROUP BY hadm_id
)
SELECT
    hadm_id,
    primary_icd_code,
    (
        SELECT printf('%02d', max(icd_chapter)) FROM silver_diagnoses AS code
        WHERE code.hadm_id = per_admission.hadm_id AND code.primary_icd_code = per_admission.primary_icd_code
    ) AS primary_diagnosis_group,
    list_contains(chapters, 1)::INTEGER AS icd10_chap_01,
    list_contains(chapters, 2)::INTEGER AS icd10_chap_02,
    list_contains(chapters, 3)::INTEGER AS icd10_chap_03,
    list_contains(chapters, 4)::INTEGER AS icd10_chap_04,
    list_contains(chapters, 5)::INTEGER AS icd10_chap_05,
    list_contains(chapters, 6)::INTEGER AS icd10_chap_06,
    list_contains(chapters, 7)::INTEGER AS icd10_chap_07,
    list_contains(chapters, 8)::INTEGER AS icd10_chap_08,
    list_contains(chapters, 9)::INTEGER AS icd10_chap_09,
    list_contains(chapters, 10)::INTEGER AS icd10_chap_10,
    list_contains(chapters, 11)::INTEGER AS icd10_chap_11,
    list_contains(chapters, 12)::INTEGER AS icd10_chap_12,
    list_contains(chapters, 13)::INTEGER AS icd10_chap_13,
    list_contains(chapters, 14)::INTEGER AS icd10_chap_14,
    list_contains(chapters, 15)::INTEGER AS icd10_chap_15,
    list_contains(chapters, 16)::INTEGER AS icd10_chap_16,
    list_contains(chapters, 17)::INTEGER AS icd10_chap_17,
    list_contains(chapters, 18)::INTEGER AS icd10_chap_18,
    list_contains(chapters, 19)::INTEGER AS icd10_chap_19,
    list_contains(chapters, 20)::INTEGER AS icd10_chap_20,
    list_contains(chapters, 21)::INTEGER AS icd10_chap_21,
    codes::INTEGER AS code_count,
    len(chapters)::INTEGER AS chapter_count
FROM per_admission
