-- Scores in 30 equal bins per class, compared with the edges as integers.
-- uses: discharge_risk_scores
WITH scores AS (
    SELECT task, split, event, round(risk * 1e6)::BIGINT AS level FROM discharge_risk_scores
), ranges AS (
    SELECT task, split, event, min(level) AS low, max(level) - min(level) AS span FROM scores GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(1, 31))::INTEGER AS bin FROM ranges
)
SELECT
    task, split, event, bin,
    (low + span * (bin - 1) / 30) / 1e6 AS lower_edge, (low + span * bin / 30) / 1e6 AS upper_edge,
    count(*) FILTER (
        if(span = 0, bin = 1, 30 * (level - low) >= span * (bin - 1) AND (bin = 30 OR 30 * (level - low) < span * bin))
    ) AS row_count
FROM bins JOIN scores USING (task, split, event)
GROUP BY ALL
