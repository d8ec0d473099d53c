-- Normalised diagnosis codes with their ICD-10 chapter.
WITH chapters AS (
    SELECT position::INTEGER AS icd_chapter, span[1:3] AS first_code, span[5:7] AS last_code
    FROM unnest([
        'A00-B99', 'C00-D49', 'D50-D89', 'E00-E89', 'F00-F99', 'G00-G99', 'H00-H59', 'H60-H95', 'I00-I99',
        'J00-J99', 'K00-K95', 'L00-L99', 'M00-M99', 'N00-N99', 'O00-O9Z', 'P00-P96', 'Q00-Q99', 'R00-R99',
        'S00-T88', 'V00-Y99', 'Z00-Z99'
    ]) WITH ORDINALITY AS spans(span, position)
), codes AS (
    SELECT
        subject_id,
        hadm_id,
        try_cast(trunc(try_cast(regexp_extract(COLUMNS('^(seq_num|icd_version)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) AS "\0",
        nullif(upper(trim(icd_code, ' ')), '') AS icd_code
    FROM diagnoses_icd
)
SELECT
    codes.*, icd_code[1:3] AS icd_prefix, CASE WHEN seq_num = 1 THEN icd_code END AS primary_icd_code, icd_chapter
FROM codes LEFT JOIN chapters
    ON icd_version = 10 AND length(icd_code) >= 3 AND icd_code[1:3] BETWEEN first_code AND last_code
