-- Predicted and observed risk per decile.
-- uses: discharge_risk_scores
WITH ranked AS (
    SELECT
        *,
        10 * (row_number() OVER (PARTITION BY task, split ORDER BY risk, hadm_id) - 1)
            // count(*) OVER (PARTITION BY task, split) + 1 AS decile
    FROM discharge_risk_scores
)
SELECT
    task, split, decile::INTEGER AS decile, count(*) AS row_count, sum(event)::BIGINT AS events,
    min(risk) AS min_risk, max(risk) AS max_risk, avg(risk) AS mean_risk, avg(event) AS observed_rate
FROM ranked
GROUP BY ALL
