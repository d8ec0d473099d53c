-- The analytical dataset and the network's adult stays.
-- uses: gold_dataset, unit_stays
SELECT * FROM gold_dataset
UNION ALL BY NAME
SELECT
    stay_id_eicu AS hadm_id, age, gender, 'test_external' AS split, 'eicu' AS source_dataset,
    sbp_mean, sbp_min, spo2_mean, spo2_min, hr_mean, hr_max, temperature_mean, resp_rate_mean
FROM unit_stays WHERE age >= 18
