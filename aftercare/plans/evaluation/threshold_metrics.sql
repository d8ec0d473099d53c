-- The outcome counts of flagging from each cut.
-- uses: discharge_risk_scores
WITH per_cut AS (
    SELECT *, unnest(['medium', 'high']) AS cut, unnest([0.15e0, 0.35e0]) AS threshold FROM discharge_risk_scores
)
SELECT
    task, split, cut, threshold,
    count(*) FILTER (risk >= threshold AND event = 1) AS true_positives,
    count(*) FILTER (risk >= threshold AND event = 0) AS false_positives,
    count(*) FILTER (risk < threshold AND event = 1) AS false_negatives,
    count(*) FILTER (risk < threshold AND event = 0) AS true_negatives,
    avg((risk >= threshold)::INTEGER) FILTER (event = 1) AS sensitivity,
    avg((risk < threshold)::INTEGER) FILTER (event = 0) AS specificity
FROM per_cut
GROUP BY ALL
