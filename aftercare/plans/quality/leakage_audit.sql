-- Rows that were charted or stored after their stay's discharge.
-- uses: admission_index, typed_chartevents, typed_labevents, typed_notes
WITH entries AS (
    SELECT 'chartevents' AS table_name, hadm_id, charttime, storetime FROM typed_chartevents
    UNION ALL SELECT 'labevents', hadm_id, charttime, storetime FROM typed_labevents
    UNION ALL SELECT 'discharge_notes', hadm_id, charttime, storetime FROM typed_notes
)
SELECT
    table_name, split, count(*) AS row_count, count(*) - count(charttime) AS untimed_rows,
    count(*) FILTER (charttime > index_time) AS future_rows,
    count(*) FILTER (charttime <= index_time AND storetime > index_time) AS late_stored_rows,
    count(DISTINCT hadm_id) FILTER (charttime IS NOT NULL AND greatest(charttime, storetime) > index_time)
        AS affected_stays
FROM entries JOIN admission_index USING (hadm_id)
GROUP BY table_name, split
