-- Each request once, with the fields of its body.
WITH requests AS (
    SELECT DISTINCT
        request_id, lower(trim(task, ' ')) AS task,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM score_requests
), texts AS (
    SELECT
        request_id,
        task,
        CASE WHEN document IS NULL THEN 'bad_json' WHEN task IN ('readmission', 'mortality') THEN 'ok' ELSE 'bad_task' END
            AS status,
        document ->> 'patient_id' AS patient_id,
        document ->> 'hadm_id' AS hadm_id,
        document ->> 'age' AS age,
        document ->> 'gender' AS gender,
        document ->> 'admission_type' AS admission_type,
        document ->> 'duration_days' AS duration_days,
        document ->> 'discharge_location' AS discharge_location,
        document ->> 'sbp_mean' AS sbp_mean,
        document ->> 'spo2_mean' AS spo2_mean,
        document ->> 'hr_mean' AS hr_mean,
        document ->> 'creatinine_mean' AS creatinine_mean,
        document ->> 'wbc_mean' AS wbc_mean,
        document ->> 'icd_chapter_09' AS icd_chapter_09,
        document ->> 'icd_chapter_10' AS icd_chapter_10
    FROM requests
), typed AS (
    SELECT
        request_id, task, status, patient_id, hadm_id, gender, admission_type, discharge_location,
        list_filter([try_cast(regexp_extract(COLUMNS('^(age|duration_days|.*_mean|icd_chapter_.*)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)], lambda x: isfinite(x))[1] AS "\0"
    FROM texts
)
SELECT
    request_id, task, status,
    patient_id, hadm_id, age, gender, admission_type, duration_days, discharge_location, sbp_mean, spo2_mean,
    hr_mean, creatinine_mean, wbc_mean, icd_chapter_09, icd_chapter_10
FROM typed
