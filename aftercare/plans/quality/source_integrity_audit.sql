WITH links(table_name, column_name, parent_table) AS (
    SELECT unnest(['admissions', 'diagnoses_icd', 'chartevents', 'labevents', 'discharge_notes']), 'subject_id', 'patients'
    UNION ALL SELECT unnest(['diagnoses_icd', 'chartevents', 'labevents', 'discharge_notes']), 'hadm_id', 'admissions'
    UNION ALL SELECT unnest(['chartevents', 'labevents']), 'itemid', 'd_items'
    UNION ALL SELECT unnest(['eicu_vitalperiodic', 'eicu_diagnosis', 'eicu_medication']), 'patientunitstayid', 'eicu_patient'
), records AS (
    SELECT 'admissions' AS table_name, subject_id FROM admissions
    UNION ALL BY NAME SELECT 'diagnoses_icd' AS table_name, subject_id, hadm_id FROM diagnoses_icd
    UNION ALL BY NAME SELECT 'chartevents' AS table_name, subject_id, hadm_id, itemid FROM chartevents
    UNION ALL BY NAME SELECT 'labevents' AS table_name, subject_id, hadm_id, itemid FROM labevents
    UNION ALL BY NAME SELECT 'discharge_notes' AS table_name, subject_id, hadm_id FROM discharge_notes
    UNION ALL BY NAME SELECT 'eicu_vitalperiodic' AS table_name, patientunitstayid FROM eicu_vitalperiodic
    UNION ALL BY NAME SELECT 'eicu_diagnosis' AS table_name, patientunitstayid FROM eicu_diagnosis
    UNION ALL BY NAME SELECT 'eicu_medication' AS table_name, patientunitstayid FROM eicu_medication
), parents(parent_table, id, owner) AS (
    SELECT 'patients', subject_id, NULL::BIGINT FROM patients
    UNION ALL SELECT 'admissions', hadm_id, subject_id FROM admissions
    UNION ALL SELECT 'd_items', itemid, NULL FROM d_items
    UNION ALL SELECT 'eicu_patient', patientunitstayid, NULL FROM eicu_patient
), pointers AS (
    SELECT links.*, subject_id,
        CASE column_name WHEN 'subject_id' THEN subject_id WHEN 'hadm_id' THEN hadm_id WHEN 'itemid' THEN itemid
            ELSE patientunitstayid END AS target
    FROM links JOIN records USING (table_name)
), judged AS (
    SELECT table_name, column_name, target, id,
        CASE WHEN target IS NULL THEN 'null' WHEN id IS NULL THEN 'orphan' WHEN owner <> subject_id THEN 'conflict'
            ELSE 'matched' END AS kind
    FROM pointers LEFT JOIN parents ON parents.parent_table = pointers.parent_table AND id = target
)
SELECT table_name, column_name, parent_table,
    count(kind) AS row_count,
    count(*) FILTER (kind = 'null') AS null_rows,
    count(*) FILTER (kind = 'orphan') AS orphan_rows,
    count(*) FILTER (kind = 'conflict') AS conflict_rows,
    count(*) FILTER (kind = 'matched') AS matched_rows,
    count(DISTINCT target) FILTER (kind = 'orphan') AS orphan_keys,
    (SELECT count(*) FROM parents WHERE parents.parent_table = links.parent_table) - count(DISTINCT id) AS unused_parents
FROM links LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name, parent_table
