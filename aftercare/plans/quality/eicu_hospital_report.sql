-- Stays, monitor rows and missing vital signs per hospital.
-- uses: unit_stays
WITH monitored AS (SELECT patientunitstayid AS stay_id_eicu, count(*) AS n FROM eicu_vitalperiodic GROUP BY ALL)
SELECT
    hospitalid,
    count(*) AS stay_count,
    count(DISTINCT uniquepid) AS person_count,
    coalesce(sum(n), 0)::BIGINT AS vital_rows,
    count(coalesce(sbp_min, spo2_min, hr_min, temperature_min, resp_rate_min)) AS stays_with_vitals,
    1 - count(sbp_min) / count(*) AS sbp_missing_rate,
    1 - count(spo2_min) / count(*) AS spo2_missing_rate,
    1 - count(hr_min) / count(*) AS hr_missing_rate,
    1 - count(temperature_min) / count(*) AS temperature_missing_rate,
    1 - count(resp_rate_min) / count(*) AS resp_rate_missing_rate
FROM unit_stays LEFT JOIN monitored USING (stay_id_eicu)
GROUP BY hospitalid
