-- Admissions at each step towards the cohort, and its statistics.
-- uses: silver_admissions
WITH joined AS (SELECT * FROM typed_admissions JOIN typed_patients USING (subject_id))
SELECT
    (SELECT count(*) FROM admissions) AS raw_count,
    (SELECT count(*) FROM joined) AS joined_count,
    (SELECT count(*) FROM joined WHERE anchor_age + year(admittime) - anchor_year >= 18) AS adult_count,
    count(*) AS final_count,
    coalesce(100 * avg(event_flag_mortality), 0) AS mortality_rate_pct,
    min(duration_days) AS min_days, max(duration_days) AS max_days, avg(duration_days) AS avg_days
FROM silver_admissions
