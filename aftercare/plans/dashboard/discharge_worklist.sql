-- Each ward's discharges of each day by urgency.
-- uses: scored_stays, vital_readings
WITH latest AS (
    PIVOT (SELECT * FROM vital_readings WHERE in_stay AND value IS NOT NULL)
    ON signal IN ('sbp', 'spo2', 'hr', 'temperature') USING arg_max(value, (charttime, value)) GROUP BY hadm_id
)
SELECT
    hadm_id, subject_id, index_time::DATE AS discharge_date, ward,
    row_number() OVER (PARTITION BY ward, discharge_date ORDER BY greater_risk DESC, hadm_id)::INTEGER AS priority,
    readmission_risk, mortality_risk,
    CASE greater_level WHEN 'low' THEN 'Stable' WHEN 'medium' THEN 'Checking' ELSE 'Intervention' END AS status,
    sbp, spo2, hr, temperature
FROM scored_stays LEFT JOIN latest USING (hadm_id)
