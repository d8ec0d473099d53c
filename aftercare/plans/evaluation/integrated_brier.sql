-- The Brier score at each grid point, and its mean up to there.
-- uses: survival_responses, discharge_risk_scores
WITH points AS (
    SELECT task, split, time_days, event, unnest(survival_function, recursive := true)
    FROM survival_responses JOIN discharge_risk_scores USING (hadm_id, task)
), dated AS (
    SELECT *, CASE WHEN task = 'readmission' THEN t WHEN t = 12 THEN 365 ELSE 30 * t END AS days FROM points
), scores AS (
    SELECT task, split, t, days, avg(pow(s_t - if(event = 1 AND time_days <= days, 0, 1), 2)) AS brier
    FROM dated GROUP BY ALL
), slices AS (
    SELECT *, (days - lag(days) OVER curve) * (brier + lag(brier) OVER curve) / 2 AS area
    FROM scores WINDOW curve AS (PARTITION BY task, split ORDER BY t)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY task, split ORDER BY t) / days AS integrated_brier FROM slices
