-- Readmissions and deaths per split and year.
-- uses: readmission_label, mortality_label
SELECT
    split, coalesce(admityear::VARCHAR, 'all') AS period, count(*) AS stay_count,
    count(DISTINCT stay.subject_id) AS subject_count,
    sum(readmission_event_30d)::BIGINT AS readmissions, sum(mortality_event_12m)::BIGINT AS deaths,
    count(*) FILTER (days_to_death_after_discharge <= 0) AS deaths_by_discharge,
    readmissions / stay_count AS readmission_rate, deaths / stay_count AS mortality_rate
FROM admission_index AS stay JOIN readmission_label USING (hadm_id) JOIN mortality_label USING (hadm_id)
GROUP BY split, ROLLUP (admityear)
