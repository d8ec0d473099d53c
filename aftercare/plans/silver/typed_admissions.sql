-- Admissions with typed times and canonical labels.
SELECT
    hadm_id,
    subject_id,
    try_cast(regexp_extract(COLUMNS('^(admittime|dischtime|deathtime)$'),
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1) AS TIMESTAMP) AS "\0",
    try_cast(trunc(try_cast(regexp_extract(hospital_expire_flag,
        '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) AS hospital_expire_flag,
    nullif(upper(trim(COLUMNS('^(admission_type|insurance|marital_status|race|discharge_location)$'), ' ')), '')
        AS "\0",
    coalesce(nullif(upper(trim(ward, ' ')), ''), 'UNKNOWN') AS ward
FROM admissions
