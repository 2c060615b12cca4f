-- Per topic delivery delay percentiles and late messages.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS readable FROM m
),
l AS (SELECT topic, (epoch_ms(kafka_ts) - (j->>'$.metadata.ingestion_time')::DOUBLE) / 1000.0 AS lag
      FROM env WHERE readable AND json_type(j, '$.metadata.ingestion_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
r AS (SELECT topic, lag, count(*) OVER (PARTITION BY topic ORDER BY lag RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
             count(*) OVER (PARTITION BY topic) AS n FROM l)
SELECT topic, max(n)::BIGINT AS messages, min(lag) FILTER (WHERE le >= 0.5 * n) AS p50_lag, min(lag) FILTER (WHERE le >= 0.99 * n) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 60) AS late_messages
FROM r GROUP BY topic
