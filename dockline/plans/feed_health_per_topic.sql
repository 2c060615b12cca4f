-- Per topic: missing, unreadable, repeated, misattributed and empty messages.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS readable FROM m
),
reg AS (SELECT topic, list(producer_id) AS producers FROM feed_registry GROUP BY topic),
x AS (
  SELECT env.*, CASE WHEN json_type(j, '$.payload.data.stations') = 'ARRAY' THEN json_array_length(j, '$.payload.data.stations')
                     WHEN json_type(j, '$.payload.network.stations') = 'ARRAY' THEN json_array_length(j, '$.payload.network.stations') END AS n,
         reg.producers
  FROM env LEFT JOIN reg USING (topic)),
c AS (SELECT topic, sum(k - 1) AS copies FROM (SELECT topic, count(*) AS k FROM feed_messages WHERE message_key IS NOT NULL GROUP BY topic, message_key, value) t GROUP BY topic)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT readable) AS unreadable,
       coalesce(max(c.copies), 0)::BIGINT AS copies,
       count(*) FILTER (WHERE readable AND NOT coalesce(list_contains(producers, json_extract_string(j, '$.metadata.producer_id')), false)) AS wrong_producer,
       count(*) FILTER (WHERE readable AND n = 0) AS empty_stations,
       coalesce(sum(n) FILTER (WHERE readable), 0)::BIGINT AS station_elements
FROM x LEFT JOIN c USING (topic) GROUP BY topic
