-- Bedside readings with typed times and values.
SELECT
    hadm_id,
    itemid,
    try_cast(regexp_extract(COLUMNS('^(charttime|storetime)$'),
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1) AS TIMESTAMP) AS "\0",
    list_filter([try_cast(regexp_extract(valuenum,
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)], lambda x: isfinite(x))[1] AS valuenum
FROM chartevents
