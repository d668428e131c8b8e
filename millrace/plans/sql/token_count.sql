-- Token counts under the white-space and the non-word tokenisers.
WITH s AS (SELECT sentence_id, any_value(sentence) AS sentence FROM sentences GROUP BY sentence_id)
SELECT sentence_id, CAST(len(CASE WHEN sentence IS NULL THEN CAST([] AS VARCHAR[])
            WHEN lower(sentence) = '' THEN ['']
            WHEN regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS INTEGER) AS tokens, CAST(len(list_filter(regexp_split_to_array(lower(coalesce(sentence, '')), '[^a-z0-9_]'), lambda t: t <> '')) AS INTEGER) AS regex_tokens FROM s
