-- GBFS station information: one name-and-position row per station element of every good message.
WITH msg AS (
  SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages
  WHERE topic = 'station_information'
), good AS (
  SELECT j, json_extract(j, '$.payload.data.stations[*]') AS st
  FROM msg
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.metadata') = 'OBJECT'
    AND json_type(j, '$.payload') = 'OBJECT'
    AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_information'
    AND json_type(j, '$.payload.data.stations') = 'ARRAY'
), ok AS (
  SELECT j, st FROM good
  WHERE NOT list_bool_or(list_transform(st, lambda s: json_extract_string(s, '$.station_id') IS NULL))
     OR len(st) = 0
), el AS (
  SELECT j, unnest(st) AS s FROM ok
)
SELECT
  json_extract_string(s, '$.station_id') AS station_id,
  json_extract_string(s, '$.name') AS name,
  CASE WHEN json_type(s, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lat')::DOUBLE END AS latitude,
  CASE WHEN json_type(s, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lon')::DOUBLE END AS longitude,
  CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT')
       THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
FROM el
