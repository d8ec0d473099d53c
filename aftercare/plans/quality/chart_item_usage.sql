-- Volume and value range of every charted item.
-- uses: typed_chartevents
SELECT
    itemid, label, abbreviation, unitname, count(*) AS row_count, count(DISTINCT hadm_id) AS admission_count,
    count(valuenum) AS numeric_count, min(valuenum) AS min_value, max(valuenum) AS max_value,
    avg(valuenum) AS mean_value
FROM typed_chartevents LEFT JOIN d_items USING (itemid)
GROUP BY ALL
