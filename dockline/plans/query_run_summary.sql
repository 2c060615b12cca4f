-- Each streaming query's runs, restarts, failures, batches and liveness.
WITH e AS (SELECT *, CASE WHEN json_valid(progress_json) THEN progress_json::JSON END AS p FROM query_events),
q AS (
  SELECT query_id, max(app_name) AS app_name, count(DISTINCT run_id) AS runs,
         count(*) FILTER (WHERE event_type = 'QueryTerminatedEvent' AND exception IS NOT NULL) AS failed_stops,
         count(DISTINCT CASE WHEN event_type = 'QueryProgressEvent' AND json_type(p, '$.batchId') IN ('UBIGINT', 'BIGINT') THEN (p->>'$.batchId')::BIGINT END) AS batches,
         min(event_time) AS first_event, max(event_time) AS last_event
  FROM e GROUP BY query_id),
b AS (
  SELECT query_id, sum(n) AS input_rows FROM (
    SELECT query_id, n, row_number() OVER (PARTITION BY query_id, bid ORDER BY event_time, n NULLS FIRST) AS rn
    FROM (SELECT query_id, event_time, (p->>'$.batchId')::BIGINT AS bid,
                 CASE WHEN json_type(p, '$.numInputRows') IN ('UBIGINT', 'BIGINT') THEN (p->>'$.numInputRows')::BIGINT END AS n
          FROM e WHERE event_type = 'QueryProgressEvent' AND json_type(p, '$.batchId') IN ('UBIGINT', 'BIGINT')) x) y
  WHERE rn = 1 GROUP BY query_id),
r AS (
  SELECT query_id, ended, row_number() OVER (PARTITION BY query_id ORDER BY start DESC, ended DESC, run_id DESC) AS rn
  FROM (SELECT query_id, run_id, min(event_time) AS start, max(CASE WHEN event_type = 'QueryTerminatedEvent' THEN 1 ELSE 0 END) AS ended
        FROM e GROUP BY query_id, run_id) z)
SELECT q.query_id, q.app_name, q.runs, q.runs - 1 AS restarts, q.failed_stops, q.batches, b.input_rows::BIGINT AS input_rows,
       q.first_event, q.last_event, r.ended = 0 AS still_running
FROM q LEFT JOIN b USING (query_id) LEFT JOIN r ON r.query_id = q.query_id AND r.rn = 1
