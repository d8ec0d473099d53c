-- Notes by their number of tokens.
-- uses: silver_notes_clean
WITH lengths AS (
    SELECT coalesce(token_count, 0) AS token_count, count(*) AS note_count
    FROM discharge_notes LEFT JOIN silver_notes_clean USING (note_id) GROUP BY 1
)
SELECT *, sum(note_count) OVER (ORDER BY token_count) / sum(note_count) OVER () AS cumulative_share FROM lengths
