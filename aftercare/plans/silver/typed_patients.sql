-- Patients with typed columns.
SELECT
    subject_id,
    gender,
    try_cast(trunc(try_cast(regexp_extract(COLUMNS('^(anchor_age|anchor_year)$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) AS "\0",
    try_cast(regexp_extract(dod,
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1) AS TIMESTAMP) AS dod
FROM patients
