-- Every raw value of the typed columns, held against the pattern of its type.
WITH raw AS (
    SELECT 'admissions' AS table_name, column_name, text
    FROM admissions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (admittime, dischtime, deathtime, hospital_expire_flag))
    UNION ALL
    SELECT 'patients', column_name, text
    FROM patients UNPIVOT INCLUDE NULLS (text FOR column_name IN (anchor_age, anchor_year, dod))
    UNION ALL
    SELECT 'chartevents', column_name, text
    FROM chartevents UNPIVOT INCLUDE NULLS (text FOR column_name IN (charttime, valuenum))
    UNION ALL
    SELECT 'labevents', column_name, text
    FROM labevents UNPIVOT INCLUDE NULLS (text FOR column_name IN (charttime, valuenum))
    UNION ALL
    SELECT 'diagnoses_icd', column_name, text
    FROM diagnoses_icd UNPIVOT INCLUDE NULLS (text FOR column_name IN (seq_num, icd_version))
), judged AS (
    SELECT
        *,
        CASE
            WHEN column_name LIKE '%time' OR column_name = 'dod' THEN try_cast(regexp_extract(text,
                '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?) *$', 1) AS TIMESTAMP) IS NOT NULL
            WHEN column_name = 'valuenum' THEN isfinite(try_cast(regexp_extract(text,
                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE))
            ELSE try_cast(trunc(try_cast(regexp_extract(text,
                '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) IS NOT NULL
        END AS readable
    FROM raw
), typed_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('admissions', ['admittime', 'dischtime', 'deathtime', 'hospital_expire_flag']),
        ('patients', ['anchor_age', 'anchor_year', 'dod']),
        ('chartevents', ['charttime', 'valuenum']),
        ('labevents', ['charttime', 'valuenum']),
        ('diagnoses_icd', ['seq_num', 'icd_version'])
    ) AS listed (table_name, names)
)
SELECT
    table_name, column_name, count(judged.column_name) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (readable) AS readable_count, count(text) - readable_count AS unreadable_count
FROM typed_columns LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
