-- Results of each lab after each filter.
-- uses: silver_labs_24h
WITH results AS (SELECT *, if(in_first_day AND value IS NOT NULL, hadm_id, NULL) AS kept_for FROM lab_results)
SELECT
    lab,
    (SELECT count(*) FROM labevents) AS input_rows,
    count(labevent_id) AS item_rows,
    count(labevent_id) FILTER (hadm_id IS NULL) AS outpatient_rows,
    count(kept_for) AS kept_rows,
    count(DISTINCT kept_for) AS stays_with_lab,
    (SELECT count(*) FROM silver_labs_24h) AS stays_with_any_lab,
    1 - count(DISTINCT kept_for) / (SELECT nullif(count(*), 0) FROM silver_admissions) AS missing_rate
FROM unnest([
    'creatinine', 'bun', 'sodium', 'potassium', 'wbc', 'hemoglobin', 'platelet', 'lactate', 'albumin',
    'bilirubin_total'
]) AS labs(lab) LEFT JOIN results USING (lab)
GROUP BY lab
