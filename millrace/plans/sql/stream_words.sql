-- Single-space words of each distinct message with their positions.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
           any_value(created_at) AS created_at
    FROM feed_messages GROUP BY topic, kafka_partition, kafka_offset
), w AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(value, ' ') AS ws FROM m WHERE value IS NOT NULL
)
SELECT topic, kafka_partition, kafka_offset, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos,
       unnest(ws) AS word
FROM w
