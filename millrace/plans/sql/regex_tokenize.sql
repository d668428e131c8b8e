-- Lower-cased text split at every character outside [a-z0-9_], empty tokens dropped.
WITH s AS (SELECT sentence_id, any_value(sentence) AS sentence FROM sentences GROUP BY sentence_id)
SELECT sentence_id, list_filter(regexp_split_to_array(lower(coalesce(sentence, '')), '[^a-z0-9_]'), lambda t: t <> '') AS words FROM s
