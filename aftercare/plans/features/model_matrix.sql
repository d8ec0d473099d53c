-- Every stay's features with their gaps filled.
-- uses: train_medians
PIVOT (SELECT * FROM feature_values LEFT JOIN train_medians USING (feature))
ON feature IN (
    'gender', 'age', 'length_of_stay_days', 'sbp_mean', 'sbp_min', 'spo2_mean', 'spo2_min', 'hr_mean',
    'hr_max', 'temperature_mean', 'resp_rate_mean', 'creatinine_mean', 'bun_mean', 'sodium_mean',
    'potassium_mean', 'wbc_mean', 'hemoglobin_mean', 'platelet_mean', 'lactate_mean', 'albumin_mean',
    'bilirubin_total_mean', 'creatinine_max', 'icd10_chap_01', 'icd10_chap_02', 'icd10_chap_03',
    'icd10_chap_04', 'icd10_chap_05', 'icd10_chap_06', 'icd10_chap_07', 'icd10_chap_08', 'icd10_chap_09',
    'icd10_chap_10', 'icd10_chap_11', 'icd10_chap_12', 'icd10_chap_13', 'icd10_chap_14', 'icd10_chap_15',
    'icd10_chap_16', 'icd10_chap_17', 'icd10_chap_18', 'icd10_chap_19', 'icd10_chap_20', 'icd10_chap_21'
)
USING first(coalesce(value, fill_value, 0))
GROUP BY hadm_id, split
