-- Survival and readmission labels that count from admission.
-- uses: readmission_label
SELECT
    hadm_id, split, duration_days, hospital_expire_flag AS event_flag_mortality,
    least(duration_days, 365) AS time_days,
    time_days / (365 / 12) AS time_months,
    CASE WHEN hospital_expire_flag = 1 AND duration_days <= 365 THEN 1 WHEN hospital_expire_flag IS NOT NULL THEN 0 END
        AS event_observed,
    readmission_event_30d AS event_flag_readmission,
    if(duration_days <= 30, readmission_event_30d, 0) AS readmit_30d
FROM admission_index JOIN typed_admissions USING (hadm_id) JOIN readmission_label USING (hadm_id)
