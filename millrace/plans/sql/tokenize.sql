-- Lower-cased text split at each ASCII white-space character; trailing separators give no token.
WITH s AS (SELECT sentence_id, any_value(sentence) AS sentence FROM sentences GROUP BY sentence_id)
SELECT sentence_id, CASE WHEN sentence IS NULL THEN CAST([] AS VARCHAR[])
            WHEN lower(sentence) = '' THEN ['']
            WHEN regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS words FROM s
