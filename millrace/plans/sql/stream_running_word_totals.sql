-- Occurrences of each single-space word over all distinct messages.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
           any_value(created_at) AS created_at
    FROM feed_messages GROUP BY topic, kafka_partition, kafka_offset
)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM m WHERE value IS NOT NULL)
GROUP BY word
