-- Readings of each vital sign after each filter.
-- uses: vital_readings
WITH readings AS (SELECT *, if(in_first_day, value, NULL) AS kept FROM vital_readings)
SELECT
    signal,
    (SELECT count(*) FROM chartevents) AS input_rows,
    count(readings.signal) AS item_rows,
    count(*) FILTER (in_first_day) AS window_rows,
    count(kept) AS kept_rows,
    count(DISTINCT hadm_id) FILTER (kept IS NOT NULL) AS stays_with_signal,
    (
        SELECT count(*)
        FROM (SELECT 1 FROM readings WHERE kept IS NOT NULL GROUP BY hadm_id HAVING count(DISTINCT signal) = 5)
    ) AS complete_stays,
    1 - count(DISTINCT hadm_id) FILTER (kept IS NOT NULL) / (SELECT nullif(count(*), 0) FROM silver_admissions)
        AS missing_rate,
    min(kept) AS min_value,
    max(kept) AS max_value
FROM unnest(['sbp', 'spo2', 'hr', 'temperature', 'resp_rate']) AS signals(signal) LEFT JOIN readings USING (signal)
GROUP BY signal
