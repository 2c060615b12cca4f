-- Listener events as monitoring metric rows.
WITH e AS (SELECT *, CASE WHEN json_valid(progress_json) THEN progress_json::JSON END AS p FROM query_events)
SELECT run_id, event_time, 'AWS/ElasticMapReduce' AS namespace, 'is_app_running' AS metric,
       CASE WHEN event_type = 'QueryTerminatedEvent' THEN 0.0 ELSE 1.0 END AS value, 'Count' AS unit, MAP {'ApplicationName': app_name, 'JobFlowId': cluster_id} AS dimensions
FROM e WHERE event_type IN ('QueryStartedEvent', 'QueryProgressEvent', 'QueryTerminatedEvent')
UNION ALL
SELECT run_id, event_time, 'AWS/ElasticMapReduce', 'numberOfInputRows', (p->>'$.numInputRows')::DOUBLE, 'Count', MAP {'ApplicationName': app_name, 'JobFlowId': cluster_id}
FROM e WHERE event_type = 'QueryProgressEvent' AND json_type(p, '$.numInputRows') IN ('UBIGINT', 'BIGINT')
UNION ALL
SELECT run_id, event_time, 'AWS/ElasticMapReduce', 'inputRowsPerSecond', (p->>'$.inputRowsPerSecond')::DOUBLE, 'Count', MAP {'ApplicationName': app_name, 'JobFlowId': cluster_id}
FROM e WHERE event_type = 'QueryProgressEvent' AND json_type(p, '$.inputRowsPerSecond') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
UNION ALL
SELECT run_id, event_time, 'AWS/ElasticMapReduce', 'processedRowsPerSecond', (p->>'$.processedRowsPerSecond')::DOUBLE, 'Count', MAP {'ApplicationName': app_name, 'JobFlowId': cluster_id}
FROM e WHERE event_type = 'QueryProgressEvent' AND json_type(p, '$.processedRowsPerSecond') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
