-- Each stay's vital-sign statistics over its first 24 hours.
-- uses: vital_readings
PIVOT (SELECT * FROM vital_readings WHERE in_first_day AND value IS NOT NULL)
ON signal IN ('sbp', 'spo2', 'hr', 'temperature', 'resp_rate')
USING avg(value) AS mean, min(value) AS min, max(value) AS max, count(value) AS count
GROUP BY hadm_id, admityear
