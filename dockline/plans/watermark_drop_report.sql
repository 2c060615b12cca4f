-- Rows each stateful streaming query dropped behind its watermark.
WITH e AS (SELECT *, CASE WHEN json_valid(progress_json) THEN progress_json::JSON END AS p FROM query_events),
s AS (
  SELECT query_id, app_name,
         list_sum(list_transform(json_extract(p, '$.stateOperators[*]'), lambda o: coalesce(TRY_CAST(o->>'$.numRowsDroppedByWatermark' AS BIGINT), 0))) AS dropped,
         list_max(list_transform(json_extract(p, '$.stateOperators[*]'), lambda o: coalesce(TRY_CAST(o->>'$.numRowsTotal' AS BIGINT), 0))) AS total
  FROM e WHERE event_type = 'QueryProgressEvent' AND json_array_length(p, '$.stateOperators') > 0)
SELECT query_id, app_name, count(*) AS progress_events, sum(dropped)::BIGINT AS dropped_rows, max(total)::BIGINT AS max_state_rows
FROM s GROUP BY query_id, app_name
