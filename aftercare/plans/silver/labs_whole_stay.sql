-- Each stay's lab statistics over its whole length.
-- uses: lab_results
PIVOT (SELECT * FROM lab_results WHERE in_stay AND value IS NOT NULL)
ON lab IN (
    'creatinine', 'bun', 'sodium', 'potassium', 'wbc', 'hemoglobin', 'platelet', 'lactate', 'albumin',
    'bilirubin_total'
)
USING
    avg(value) AS mean, min(value) AS min, max(value) AS max,
    arg_max(value, (charttime, labevent_id)) AS latest, count(value) AS count
GROUP BY hadm_id
