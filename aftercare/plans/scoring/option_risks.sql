-- The formula's prediction for each stay and task under each discharge option. A null option is the actual plan.
-- uses: admission_index
WITH per_task AS (
    SELECT
        hadm_id, age, ward, index_time, discharge_location, epoch(stay.dischtime - stay.admittime) / 86400 AS days,
        unnest(['readmission', 'mortality']) AS task
    FROM admission_index AS stay JOIN typed_admissions USING (hadm_id)
), per_option AS (
    SELECT *, unnest([NULL, 'HOME', 'HOME HEALTH CARE', 'SNF']) AS discharge_option FROM per_task
)
SELECT
    *,
    coalesce(discharge_option, discharge_location) AS location,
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
FROM per_option
