-- What flagging each distinct risk and all higher ones catches.
-- uses: discharge_risk_scores
SELECT DISTINCT
    task, split, round(risk * 1e6)::INTEGER AS threshold_millionths,
    (sum(event) OVER flagged)::BIGINT AS true_positives,
    (sum(1 - event) OVER flagged)::BIGINT AS false_positives,
    true_positives / sum(event) OVER everyone AS tpr,
    false_positives / sum(1 - event) OVER everyone AS fpr,
    avg(event) OVER flagged AS "precision"
FROM discharge_risk_scores
WINDOW everyone AS (PARTITION BY task, split), flagged AS (PARTITION BY task, split ORDER BY risk DESC)
QUALIFY count(*) OVER everyone >= 10 AND count(DISTINCT event) OVER everyone = 2
