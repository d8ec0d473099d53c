-- The analytical dataset with one column per chapter flag.
-- uses: readmission_label, mortality_label, silver_vitals_24h, silver_labs_24h, diagnosis_features
SELECT
    stay.subject_id, hadm_id, stay.admittime, stay.dischtime, stay.index_time,
    age, gender, admission_type, insurance, marital_status, race, duration_days AS length_of_stay_days,
    sbp_mean, sbp_min, spo2_mean, spo2_min, hr_mean, hr_max, temperature_mean, resp_rate_mean,
    creatinine_mean, bun_mean, sodium_mean, potassium_mean, wbc_mean, hemoglobin_mean, platelet_mean,
    lactate_mean, albumin_mean, bilirubin_total_mean, creatinine_max,
    COLUMNS('^icd10_chap_'), primary_diagnosis_group, discharge_location,
    readmission_time_days, readmission_event_30d, mortality_time_days, mortality_time_months, mortality_event_12m,
    split, stay.admityear, 'mimic' AS source_dataset
FROM admission_index AS stay
JOIN typed_admissions USING (hadm_id)
JOIN readmission_label USING (hadm_id)
JOIN mortality_label USING (hadm_id)
LEFT JOIN silver_vitals_24h USING (hadm_id)
LEFT JOIN silver_labs_24h USING (hadm_id)
LEFT JOIN diagnosis_features USING (hadm_id)
