-- Concordance by going through every comparable pair.
-- uses: discharge_risk_scores
WITH pairs AS (
    SELECT
        task, split, count(*) AS pair_count,
        count(*) FILTER (early.risk > late.risk) AS concordant, count(*) FILTER (early.risk = late.risk) AS tied
    FROM discharge_risk_scores AS early JOIN discharge_risk_scores AS late USING (task, split)
    WHERE early.event = 1
        AND (late.time_days > early.time_days OR late.time_days = early.time_days AND late.event = 0)
    GROUP BY ALL
), sizes AS (
    SELECT task, split, count(*) AS row_count FROM discharge_risk_scores GROUP BY ALL
)
SELECT
    task, split, row_count, coalesce(COLUMNS('^(pair_count|concordant|tied)$'), 0) AS "\0",
    if(row_count >= 10, (concordant + tied / 2) / pair_count, NULL) AS c_index
FROM sizes LEFT JOIN pairs USING (task, split)
