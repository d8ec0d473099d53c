-- Every reading of a vital sign, with a null value if it is implausible, and where it falls in its stay.
-- uses: typed_chartevents, silver_admissions
WITH converted AS (
    SELECT
        hadm_id, charttime, lower(trim(abbreviation, ' ')) AS signal,
        CASE WHEN signal = 'temperature' AND unitname = '°F' THEN (valuenum - 32) / 1.8 ELSE valuenum END AS number
    FROM typed_chartevents JOIN d_items USING (itemid)
    WHERE signal IN ('sbp', 'spo2', 'hr', 'temperature', 'resp_rate')
)
SELECT
    hadm_id, admityear, signal, charttime,
    CASE
        WHEN signal = 'sbp' AND number NOT BETWEEN 40 AND 300 THEN NULL
        WHEN signal = 'spo2' AND number NOT BETWEEN 50 AND 100 THEN NULL
        WHEN signal = 'hr' AND number NOT BETWEEN 20 AND 250 THEN NULL
        ELSE number
    END AS value,
    charttime BETWEEN admittime AND dischtime AS in_stay,
    in_stay AND charttime < admittime + INTERVAL 24 HOURS AS in_first_day
FROM converted LEFT JOIN silver_admissions USING (hadm_id)
