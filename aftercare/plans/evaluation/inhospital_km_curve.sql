-- Kaplan-Meier survival in hospital of the train split.
-- uses: inhospital_labels
WITH stays AS (
    SELECT * FROM inhospital_labels WHERE split = 'train' AND event_observed IS NOT NULL
), life_table AS (
    SELECT
        time_days, time_months,
        (SELECT count(*) FROM stays AS later WHERE later.time_days >= stays.time_days) AS at_risk,
        count(*) FILTER (event_observed = 1) AS events, count(*) FILTER (event_observed = 0) AS censored
    FROM stays GROUP BY time_days, time_months
), estimates AS (
    SELECT
        *,
        product(1 - events / at_risk) OVER (ORDER BY time_days) AS survival,
        sum(events / nullif(at_risk * (at_risk - events), 0)) OVER (ORDER BY time_days) AS variance
    FROM life_table
)
SELECT
    time_days, time_months, at_risk, events, censored, survival,
    if(survival IN (0, 1), survival, pow(survival, exp(1.959964 * sqrt(variance) / -ln(survival)))) AS ci_lower,
    if(survival IN (0, 1), survival, pow(survival, exp(1.959964 * sqrt(variance) / ln(survival)))) AS ci_upper
FROM estimates
