-- The stays that each source of features covers.
-- uses: admission_index, silver_vitals_24h, silver_labs_24h, diagnosis_features, silver_notes_clean
WITH flags AS (
    SELECT
        split,
        hadm_id IN (SELECT hadm_id FROM silver_vitals_24h) AS vitals,
        hadm_id IN (SELECT hadm_id FROM silver_labs_24h) AS labs,
        hadm_id IN (SELECT hadm_id FROM diagnosis_features) AS diagnoses,
        hadm_id IN (SELECT hadm_id FROM diagnosis_features WHERE primary_icd_code IS NOT NULL) AS primary_diagnosis,
        hadm_id IN (SELECT hadm_id FROM silver_notes_clean WHERE hadm_id IS NOT NULL) AS notes
    FROM admission_index
)
SELECT
    split, source, count(*) AS stay_count, count(*) FILTER (covered) AS covered_count,
    covered_count / stay_count AS coverage
FROM (SELECT *, vitals AND labs AND diagnoses AND primary_diagnosis AND notes AS "all" FROM flags)
UNPIVOT (covered FOR source IN (COLUMNS(* EXCLUDE (split))))
GROUP BY split, source
