-- The exact train median of each feature that is filled with it.
-- uses: feature_values
SELECT feature, count(value) AS value_count, median(value) AS median_value, coalesce(median_value, 0) AS fill_value
FROM unnest([
    'gender', 'age', 'length_of_stay_days', 'sbp_mean', 'sbp_min', 'spo2_mean', 'spo2_min', 'hr_mean',
    'hr_max', 'temperature_mean', 'resp_rate_mean', 'creatinine_mean', 'bun_mean', 'sodium_mean',
    'potassium_mean', 'wbc_mean', 'hemoglobin_mean', 'platelet_mean', 'lactate_mean', 'albumin_mean',
    'bilirubin_total_mean', 'creatinine_max'
]) AS features(feature)
LEFT JOIN (SELECT * FROM feature_values WHERE split = 'train') USING (feature)
GROUP BY feature
