-- Each stay's curves per task and discharge option.
-- uses: option_risks
SELECT
    hadm_id, task, discharge_option,
    discharge_option IS NOT DISTINCT FROM discharge_location AS is_current,
    [{'t': t::INTEGER, 's_t': survival[t + 1]} FOR t IN range(len(survival))] AS survival_function,
    [{'t': t::INTEGER, 'h_t': ln(survival[t]) - ln(survival[t + 1])} FOR t IN range(1, len(survival))]
        AS hazard_function
FROM option_risks WHERE discharge_option IS NOT NULL
