-- Stays in the five newest years.
-- uses: silver_admissions
SELECT admityear, count(*) AS stay_count FROM silver_admissions GROUP BY admityear ORDER BY admityear DESC LIMIT 5
