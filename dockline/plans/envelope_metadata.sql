-- Each message's envelope metadata and key check.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS readable FROM m
)
SELECT topic, kafka_partition, kafka_offset, readable AS parsed,
  CASE WHEN readable THEN json_extract_string(j, '$.metadata.producer_id') END AS producer_id,
  CASE WHEN readable AND json_type(j, '$.metadata.size') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.metadata.size')::BIGINT END AS size,
  CASE WHEN readable THEN json_extract_string(j, '$.metadata.message_id') END AS message_id,
  CASE WHEN readable AND json_type(j, '$.metadata.ingestion_time') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.metadata.ingestion_time')::BIGINT END AS ingestion_time,
  length(value)::INTEGER AS payload_chars,
  message_key = CASE WHEN readable THEN json_extract_string(j, '$.metadata.message_id') END AS key_matches
FROM env
