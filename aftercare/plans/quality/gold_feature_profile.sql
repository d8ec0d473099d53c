-- Missing rate and distribution of each numeric feature per split.
-- uses: feature_values
SELECT
    split, feature, count(*) AS row_count, count(*) - count(value) AS missing_count,
    missing_count / row_count AS missing_rate,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM feature_values WHERE feature <> 'gender'
GROUP BY split, feature
