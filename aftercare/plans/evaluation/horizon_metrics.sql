-- ROC area from the rank sum of the positives, and average precision as their mean precision.
-- uses: discharge_risk_scores
WITH ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(event) OVER (PARTITION BY task, split ORDER BY risk DESC) AS precision_here
    FROM discharge_risk_scores
    WINDOW rising AS (PARTITION BY task, split ORDER BY risk)
), measured AS (
    SELECT
        task, split, count(*) AS row_count, sum(event)::BIGINT AS positives,
        (sum(mid_rank * event) - positives * (positives + 1) / 2) / (positives * (row_count - positives)) AS auc,
        avg(precision_here) FILTER (event = 1) AS average_precision,
        avg(pow(risk - event, 2)) AS brier
    FROM ranked GROUP BY task, split
)
SELECT
    task, split, row_count, positives,
    if(row_count >= 10 AND positives NOT IN (0, row_count), COLUMNS('^(auc|average_precision|brier)$'), NULL) AS "\0"
FROM measured
