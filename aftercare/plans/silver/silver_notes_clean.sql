-- The notes that have tokens left once placeholders and stop words are gone.
-- uses: typed_notes
SELECT
    note_id, subject_id, hadm_id, charttime,
    list_filter(
        regexp_extract_all(lower(regexp_replace(text, '(?s)\[\*\*.*?\*\*\]', ' ', 'g')), '[\pL\pN]+'),
        lambda token: token NOT IN (
            'a', 'an', 'and', 'as', 'at', 'by', 'for', 'in', 'is', 'of', 'on', 'or', 'the', 'to', 'was', 'with',
            'patient', 'admission', 'discharge', 'mg', 'daily'
        )
    ) AS tokens,
    len(tokens)::INTEGER AS token_count
FROM typed_notes
WHERE token_count > 0
