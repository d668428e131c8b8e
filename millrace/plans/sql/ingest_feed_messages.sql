-- Each distinct message once, with the UTC date of its producer time.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
           any_value(created_at) AS created_at
    FROM feed_messages GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, kafka_partition, kafka_offset, msg_key, value, created_at,
       CAST(timezone('UTC', created_at) AS DATE) AS event_date
FROM m
