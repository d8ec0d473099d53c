-- The analytical dataset with its chapter flags in one array.
-- uses: stored_gold
SELECT
    subject_id, hadm_id, admittime, dischtime, index_time,
    age, gender, admission_type, insurance, marital_status, race, length_of_stay_days,
    COLUMNS('_(mean|min|max)$'),
    CASE WHEN icd10_chap_01 IS NOT NULL THEN flags END AS chapter_flags,
    primary_diagnosis_group, discharge_location,
    COLUMNS('^(readmission|mortality)_'),
    split, admityear, source_dataset
FROM (SELECT *, list_value(*COLUMNS('^icd10_chap_')) AS flags FROM stored_gold)
