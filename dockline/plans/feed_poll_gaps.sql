-- Gaps longer than twice the poll interval between a feed's consecutive envelope stamps.
WITH m AS (
  SELECT topic, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), s AS (
  SELECT DISTINCT r.producer_id, m.topic, (j->>'$.metadata.ingestion_time')::BIGINT AS stamp_ms, r.poll_seconds
  FROM m JOIN feed_registry r ON r.topic = m.topic AND r.producer_id = json_extract_string(j, '$.metadata.producer_id')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
    AND json_type(j, '$.metadata.ingestion_time') IN ('UBIGINT', 'BIGINT')
), o AS (
  SELECT *, lag(stamp_ms) OVER (PARTITION BY producer_id, topic ORDER BY stamp_ms) AS prev_ms FROM s
)
SELECT producer_id, topic, prev_ms AS gap_start_ms, stamp_ms AS gap_end_ms, (stamp_ms - prev_ms) / 1000.0 AS gap_seconds, poll_seconds
FROM o WHERE prev_ms IS NOT NULL AND (stamp_ms - prev_ms) / 1000.0 > poll_seconds * 2.0
