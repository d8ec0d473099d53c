-- Stays by risk level per month of discharge.
-- uses: scored_stays
SELECT
    date_trunc('month', index_time)::DATE AS discharge_month,
    count(*) AS stay_count,
    count(*) FILTER (readmission_risk >= 0.35e0) AS high_readmission,
    count(*) FILTER (mortality_risk >= 0.35e0) AS high_mortality,
    count(*) FILTER (greater_level = 'high') AS follow_up_count,
    count(*) FILTER (greater_level = 'medium') AS medium_count,
    count(*) FILTER (greater_level = 'low') AS low_count,
    follow_up_count / stay_count AS high_risk_rate,
    avg(readmission_risk) AS expected_readmission_rate,
    avg(mortality_event_12m) AS actual_mortality_rate
FROM scored_stays
GROUP BY discharge_month
