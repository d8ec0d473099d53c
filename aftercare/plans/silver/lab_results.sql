-- Every result of a key lab, and where it falls in its stay.
-- uses: typed_labevents, silver_admissions
SELECT
    labevent_id, hadm_id, lower(trim(abbreviation, ' ')) AS lab, charttime, valuenum AS value,
    charttime BETWEEN admittime AND dischtime AS in_stay,
    in_stay AND charttime < admittime + INTERVAL 24 HOURS AS in_first_day
FROM typed_labevents JOIN d_items USING (itemid) LEFT JOIN silver_admissions USING (hadm_id)
WHERE lab IN (
    'creatinine', 'bun', 'sodium', 'potassium', 'wbc', 'hemoglobin', 'platelet', 'lactate', 'albumin',
    'bilirubin_total'
)
