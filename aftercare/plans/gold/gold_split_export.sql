-- What each split's copy of the analytical dataset holds.
-- uses: stored_gold
SELECT
    split, count(*) AS row_count, count(DISTINCT subject_id) AS subject_count,
    min(admityear) AS first_year, max(admityear) AS last_year,
    sum(readmission_event_30d)::BIGINT AS readmissions, sum(mortality_event_12m)::BIGINT AS deaths,
    count(hr_mean) AS hr_rows, count(creatinine_mean) AS creatinine_rows, count(icd10_chap_01) AS diagnosis_rows
FROM stored_gold
GROUP BY split
