-- Every CityBikes network described from its newest readable message.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS readable FROM m
),
n AS (
  SELECT json_extract_string(j, '$.payload.network.id') AS network_id, kafka_partition, kafka_offset,
         CASE WHEN json_type(j, '$.metadata.ingestion_time') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.metadata.ingestion_time')::BIGINT END AS ing,
         json_extract_string(j, '$.payload.network.name') AS name,
         json_extract_string(j, '$.payload.network.location.city') AS city,
         json_extract_string(j, '$.payload.network.location.country') AS country,
         array_to_string(json_extract_string(j, '$.payload.network.company[*]'), '; ') AS company,
         CASE WHEN json_type(j, '$.payload.network.stations') = 'ARRAY' THEN json_array_length(j, '$.payload.network.stations') END AS stations
  FROM env WHERE readable AND json_type(j, '$.payload.network') = 'OBJECT' AND json_extract_string(j, '$.payload.network.id') IS NOT NULL)
SELECT network_id, name, city, country, company, stations::INTEGER AS stations, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY ing DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) AS rn,
         count(*) OVER (PARTITION BY network_id) AS messages FROM n) t
WHERE rn = 1
