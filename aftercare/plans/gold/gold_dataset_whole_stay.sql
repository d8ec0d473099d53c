-- The analytical dataset with vital signs and labs from the whole stay.
-- uses: gold_dataset, vitals_whole_stay, labs_whole_stay
WITH without_signals AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_(mean|min|max)$')) FROM gold_dataset
)
SELECT
    subject_id, hadm_id, admittime, dischtime, index_time,
    age, gender, admission_type, insurance, marital_status, race, length_of_stay_days,
    sbp_mean, sbp_min, spo2_mean, spo2_min, hr_mean, hr_max, temperature_mean, resp_rate_mean,
    creatinine_mean, bun_mean, sodium_mean, potassium_mean, wbc_mean, hemoglobin_mean, platelet_mean,
    lactate_mean, albumin_mean, bilirubin_total_mean, creatinine_max,
    chapter_flags, primary_diagnosis_group, discharge_location,
    COLUMNS('^(readmission|mortality)_'),
    split, admityear, source_dataset
FROM without_signals
LEFT JOIN vitals_whole_stay USING (hadm_id, admityear)
LEFT JOIN labs_whole_stay USING (hadm_id)
