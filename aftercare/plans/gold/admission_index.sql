-- Every finished adult stay at discharge, with its temporal split.
-- uses: silver_admissions
SELECT
    subject_id, hadm_id, admittime, dischtime, dischtime AS index_time, age, stay.gender, duration_days, admityear,
    dod::DATE AS dod,
    CASE WHEN admityear <= 2155 THEN 'train' WHEN admityear <= 2157 THEN 'val' ELSE 'test' END AS split
FROM silver_admissions AS stay JOIN typed_patients USING (subject_id)
