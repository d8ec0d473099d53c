-- Death within 365 days of discharge.
-- uses: admission_index
SELECT
    subject_id, hadm_id, index_time, dod,
    (epoch(dod) - epoch(index_time)) / 86400 AS days_to_death_after_discharge,
    if(days_to_death_after_discharge > 0 AND days_to_death_after_discharge <= 365, 1, 0) AS mortality_event_12m,
    if(mortality_event_12m = 1, greatest(days_to_death_after_discharge, 1), 365) AS mortality_time_days,
    mortality_time_days / 30.4375 AS mortality_time_months
FROM admission_index
