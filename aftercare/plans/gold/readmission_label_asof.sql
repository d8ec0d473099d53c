-- Readmission by the subject's first admission of any kind after discharge.
-- uses: admission_index
WITH followed AS (
    SELECT
        subject_id, hadm_id, index_time,
        (
            SELECT min(later.admittime) FROM typed_admissions AS later
            WHERE later.subject_id = stay.subject_id AND later.admittime > stay.index_time
        ) AS next_admittime
    FROM admission_index AS stay
)
SELECT
    *,
    epoch(next_admittime - index_time) / 86400 AS days_to_next_admission,
    if(days_to_next_admission > 0 AND days_to_next_admission <= 30, 1, 0) AS readmission_event_30d,
    if(readmission_event_30d = 1, greatest(days_to_next_admission, 1), 30) AS readmission_time_days
FROM followed
