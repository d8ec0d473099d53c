-- The network's stays with their numbers of problems and drug orders.
-- uses: unit_stays
SELECT
    *,
    (SELECT count(*) FROM eicu_diagnosis WHERE patientunitstayid = stay_id_eicu) AS diagnosis_count,
    (SELECT count(*) FROM eicu_medication WHERE patientunitstayid = stay_id_eicu) AS medication_count
FROM unit_stays
