-- Runs of [a-z0-9_] in the lower-cased text.
WITH s AS (SELECT sentence_id, any_value(sentence) AS sentence FROM sentences GROUP BY sentence_id)
SELECT sentence_id, regexp_extract_all(lower(coalesce(sentence, '')), '[a-z0-9_]+') AS words FROM s
