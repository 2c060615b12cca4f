-- Bus messages without redelivered copies, first arrival kept.
SELECT topic, message_key, kafka_partition, kafka_offset, kafka_ts, value, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, message_key, value ORDER BY kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY topic, message_key, value) AS copies
  FROM feed_messages WHERE message_key IS NOT NULL) t
WHERE rn = 1
