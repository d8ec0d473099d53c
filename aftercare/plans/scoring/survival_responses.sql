-- Each stay's curves per task.
-- uses: option_risks
SELECT
    hadm_id, task,
    if(task = 'readmission', '30d', '12m') AS horizon, risk, 100 * risk AS risk_percent, risk_level,
    [{'t': t::INTEGER, 's_t': survival[t + 1]} FOR t IN range(len(survival))] AS survival_function,
    [{'t': t::INTEGER, 'h_t': ln(survival[t]) - ln(survival[t + 1])} FOR t IN range(1, len(survival))]
        AS hazard_function,
    rmst
FROM option_risks WHERE discharge_option IS NULL
