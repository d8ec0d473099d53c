-- The formula's answer to each accepted request.
-- uses: score_requests_parse, admission_index
WITH train AS (
    SELECT * FROM admission_index WHERE split = 'train'
), inputs AS (
    SELECT
        request_id, task, upper(trim(discharge_location, ' ')) AS location,
        NOT coalesce(age >= 0 AND duration_days >= 0, false) AS imputed,
        if(age >= 0, age, (SELECT coalesce(median(age), 0) FROM train)) AS age,
        if(duration_days >= 0, duration_days, (SELECT coalesce(median(duration_days), 0) FROM train)) AS days
    FROM score_requests_parse WHERE status = 'ok'
), predictions AS (
    SELECT
        *,
        least(greatest(round(1 / (1 + exp(-(
            CASE task
                WHEN 'readmission' THEN -3.8e0 + 0.005e0 * age + 1.2e0 * ln(1 + days)
                ELSE -6.7e0 + 0.05e0 * age + 1.1e0 * ln(1 + days)
            END
            + CASE location
                WHEN 'HOME HEALTH CARE' THEN (55.5e0 - age) / 100 WHEN 'SNF' THEN (67.2e0 - age) / 50 ELSE 0
            END
        ))), 6), 1e-6), 0.999999e0) AS risk,
        CASE WHEN risk < 0.15e0 THEN 'low' WHEN risk < 0.35e0 THEN 'medium' ELSE 'high' END AS risk_level,
        list_transform(
            if(task = 'readmission', [day / 30 FOR day IN range(31)], [day / 365 FOR day IN range(0, 360, 30) || [365]]),
            lambda elapsed: pow(1 - risk, pow(elapsed, 0.8))
        ) AS survival,
        list_sum(survival) - (survival[1] + survival[-1]) / 2 AS rmst
    FROM inputs
)
SELECT
    request_id, imputed, task,
    if(task = 'readmission', '30d', '12m') AS horizon, risk, 100 * risk AS risk_percent, risk_level,
    [{'t': t::INTEGER, 's_t': survival[t + 1]} FOR t IN range(len(survival))] AS survival_function,
    [{'t': t::INTEGER, 'h_t': ln(survival[t]) - ln(survival[t + 1])} FOR t IN range(1, len(survival))]
        AS hazard_function,
    rmst
FROM predictions
