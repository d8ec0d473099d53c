-- One row per stay with both risks.
-- uses: option_risks, mortality_label
SELECT
    hadm_id, subject_id, ward, stay.index_time, mortality_event_12m,
    max(risk) FILTER (task = 'readmission') AS readmission_risk,
    max(risk) FILTER (task = 'mortality') AS mortality_risk,
    max(risk) AS greater_risk,
    arg_max(risk_level, risk) AS greater_level
FROM option_risks JOIN mortality_label AS stay USING (hadm_id)
WHERE discharge_option IS NULL
GROUP BY ALL
