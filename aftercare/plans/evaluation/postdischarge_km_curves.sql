-- Kaplan-Meier survival on each day after discharge, overall and by discharge option.
-- uses: discharge_risk_scores
WITH stays AS (
    SELECT
        task, event, ceil(time_days) AS last_day,
        unnest(['ALL', if(discharge_location IN ('HOME', 'HOME HEALTH CARE', 'SNF'), discharge_location, 'OTHER')])
            AS cohort
    FROM discharge_risk_scores JOIN typed_admissions USING (hadm_id)
), days AS (
    SELECT *, unnest(generate_series(1, if(task = 'readmission', 30, 365)))::INTEGER AS time_days
    FROM (SELECT DISTINCT task, cohort FROM stays)
), life_table AS (
    SELECT
        task, cohort, time_days,
        count(*) FILTER (last_day >= time_days) AS at_risk,
        count(*) FILTER (last_day = time_days AND event = 1) AS events
    FROM days JOIN stays USING (task, cohort) GROUP BY ALL
), estimates AS (
    SELECT
        *,
        product(if(at_risk = 0, 1, 1 - events / at_risk)) OVER curve AS survival,
        sum(events / nullif(at_risk * (at_risk - events), 0)) OVER curve AS variance
    FROM life_table WINDOW curve AS (PARTITION BY task, cohort ORDER BY time_days)
)
SELECT
    task, cohort, time_days, at_risk, events, survival,
    if(survival IN (0, 1), survival, pow(survival, exp(1.959964 * sqrt(variance) / -ln(survival)))) AS ci_lower,
    if(survival IN (0, 1), survival, pow(survival, exp(1.959964 * sqrt(variance) / ln(survival)))) AS ci_upper
FROM estimates
