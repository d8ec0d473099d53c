-- Diagnoses by code version and over all versions.
-- uses: silver_diagnoses
SELECT
    if(grouping(icd_version) = 1, 'all', coalesce(icd_version::VARCHAR, 'unknown')) AS version,
    count(*) AS row_count,
    count(DISTINCT hadm_id) AS admission_count,
    count(DISTINCT icd_code) AS code_count,
    count(DISTINCT hadm_id) FILTER (primary_icd_code IS NOT NULL) / nullif(admission_count, 0) AS primary_rate,
    count(*) - count(icd_chapter) AS unmapped_rows
FROM silver_diagnoses
GROUP BY ROLLUP (icd_version)
