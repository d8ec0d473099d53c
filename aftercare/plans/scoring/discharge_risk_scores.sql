-- Each stay's risk per task, with what was observed.
-- uses: option_risks, readmission_label, mortality_label
SELECT
    hadm_id, task, split,
    if(task = 'readmission', readmission_time_days, mortality_time_days) AS time_days,
    if(task = 'readmission', readmission_event_30d, mortality_event_12m) AS event,
    risk, 100 * risk AS risk_percent, risk_level
FROM option_risks
JOIN admission_index USING (hadm_id) JOIN readmission_label USING (hadm_id) JOIN mortality_label USING (hadm_id)
WHERE discharge_option IS NULL
