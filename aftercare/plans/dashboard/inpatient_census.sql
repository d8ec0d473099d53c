-- Stays present, admitted and discharged per ward and day.
-- uses: typed_admissions
WITH days AS (
    SELECT *, unnest(generate_series(admittime::DATE, dischtime::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM typed_admissions WHERE dischtime >= admittime
)
SELECT
    ward, census_date, count(*) AS stay_count, count(DISTINCT subject_id) AS patient_count,
    count(*) FILTER (census_date = admittime::DATE) AS admitted,
    count(*) FILTER (census_date = dischtime::DATE) AS discharged,
    count(*) FILTER (census_date = dischtime::DATE AND hospital_expire_flag = 1) AS deaths
FROM days
GROUP BY ALL
