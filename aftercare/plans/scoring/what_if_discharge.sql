-- Each discharge option against the actual plan.
-- uses: option_risks
SELECT
    hadm_id, task, other.discharge_option,
    other.discharge_option IS NOT DISTINCT FROM actual.discharge_location AS is_current,
    other.risk, other.risk_level, other.rmst,
    other.risk - actual.risk AS risk_change, other.rmst - actual.rmst AS rmst_change
FROM option_risks AS other JOIN option_risks AS actual USING (hadm_id, task)
WHERE other.discharge_option IS NOT NULL AND actual.discharge_option IS NULL
