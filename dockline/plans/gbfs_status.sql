-- GBFS station status: one row per station element of every good status message.
WITH msg AS (
  SELECT CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages
  WHERE topic = 'station_status'
), good AS (
  SELECT j, json_extract(j, '$.payload.data.stations[*]') AS st
  FROM msg
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.metadata') = 'OBJECT'
    AND json_type(j, '$.payload') = 'OBJECT'
    AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_status'
    AND json_type(j, '$.payload.data.stations') = 'ARRAY'
), ok AS (
  SELECT j, st FROM good
  WHERE NOT list_bool_or(list_transform(st, lambda s: json_extract_string(s, '$.station_id') IS NULL))
     OR len(st) = 0
), el AS (
  SELECT j, unnest(st) AS s FROM ok
)
SELECT
  CASE WHEN json_type(s, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN TRY_CAST(trunc(json_extract(s, '$.num_bikes_available')::DOUBLE) AS INTEGER) END AS bikes_available,
  CASE WHEN json_type(s, '$.num_docks_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN TRY_CAST(trunc(json_extract(s, '$.num_docks_available')::DOUBLE) AS INTEGER) END AS docks_available,
  coalesce(json_type(s, '$.is_renting') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND json_extract(s, '$.is_renting')::DOUBLE = 1, false) AS is_renting,
  coalesce(json_type(s, '$.is_returning') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND json_extract(s, '$.is_returning')::DOUBLE = 1, false) AS is_returning,
  CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT')
       THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated,
  json_extract_string(s, '$.station_id') AS station_id
FROM el
