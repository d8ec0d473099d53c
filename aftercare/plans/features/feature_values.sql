-- One row per stay and numeric feature, with gender coded as a number.
-- uses: stored_gold
SELECT * FROM (
    SELECT
        hadm_id, split, CASE upper(gender) WHEN 'M' THEN 1 WHEN 'F' THEN 0 END::DOUBLE AS gender,
        COLUMNS('^(age|length_of_stay_days|.*_(mean|min|max)|icd10_chap_.*)$')::DOUBLE AS "\0"
    FROM stored_gold
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (hadm_id, split))))
