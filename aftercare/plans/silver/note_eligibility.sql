-- The notes that each leakage policy keeps.
-- uses: typed_notes, admission_index
WITH matched AS (
    SELECT note_id, hadm_id, charttime, index_time, coalesce(charttime > index_time, true) AS retrospective_only
    FROM typed_notes JOIN admission_index USING (hadm_id)
)
SELECT 'at_discharge' AS policy, * FROM matched WHERE charttime <= index_time
UNION ALL
SELECT 'retrospective', * FROM matched
