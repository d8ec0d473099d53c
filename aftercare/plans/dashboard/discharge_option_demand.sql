-- Stays per ward and month by the option with the lowest readmission risk.
-- uses: option_risks
WITH proposed AS (
    SELECT * FROM option_risks WHERE task = 'readmission' AND discharge_option IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY risk, discharge_option) = 1
)
SELECT
    ward, date_trunc('month', index_time)::DATE AS discharge_month, count(*) AS stay_count,
    count(*) FILTER (discharge_option = 'HOME') AS proposed_home,
    count(*) FILTER (discharge_option = 'HOME HEALTH CARE') AS proposed_home_health,
    count(*) FILTER (discharge_option = 'SNF') AS proposed_snf,
    count(*) FILTER (discharge_option IS DISTINCT FROM discharge_location) AS changed_count
FROM proposed
GROUP BY ALL
