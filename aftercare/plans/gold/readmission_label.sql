-- Readmission by the subject's next stay in the index.
-- uses: admission_index
WITH followed AS (
    SELECT
        subject_id, hadm_id, index_time,
        lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime
    FROM admission_index
)
SELECT
    *,
    epoch(next_admittime - index_time) / 86400 AS days_to_next_admission,
    if(days_to_next_admission > 0 AND days_to_next_admission <= 30, 1, 0) AS readmission_event_30d,
    if(readmission_event_30d = 1, greatest(days_to_next_admission, 1), 30) AS readmission_time_days
FROM followed
