-- Adult stays that cross at least one midnight.
-- uses: typed_admissions, typed_patients
SELECT
    subject_id, hadm_id, admittime, dischtime, deathtime, hospital_expire_flag AS event_flag_mortality,
    gender, anchor_age, anchor_year,
    year(admittime)::INTEGER AS admityear,
    (dischtime::DATE - admittime::DATE)::INTEGER AS duration_days,
    try_cast(anchor_age + year(admittime) - anchor_year AS INTEGER) AS age
FROM typed_admissions JOIN typed_patients USING (subject_id)
WHERE age >= 18 AND duration_days >= 1
