-- Discharge notes with typed times.
SELECT
    note_id,
    subject_id,
    hadm_id,
    try_cast(regexp_extract(COLUMNS('^(charttime|storetime)$'),
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1) AS TIMESTAMP) AS "\0",
    text
FROM discharge_notes
