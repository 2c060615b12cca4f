-- GBFS status joined to information within 90 seconds; newest enriched row per station.
WITH st AS (
  SELECT CASE WHEN json_type(s, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_bikes_available')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.num_docks_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_docks_available')::DOUBLE) AS INTEGER) END AS docks_available,
         coalesce(json_type(s, '$.is_renting') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_renting')::DOUBLE = 1, false) AS is_renting, coalesce(json_type(s, '$.is_returning') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_returning')::DOUBLE = 1, false) AS is_returning, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated,
         json_extract_string(s, '$.station_id') AS station_id
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_status')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_status' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
), inf AS (
  SELECT json_extract_string(s, '$.station_id') AS station_id, json_extract_string(s, '$.name') AS name,
         CASE WHEN json_type(s, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lat')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lon')::DOUBLE END AS longitude, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_information')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_information' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
), p AS (
  SELECT s.bikes_available, s.docks_available, s.is_renting, s.is_returning, s.last_updated, s.station_id, i.last_updated AS info_last_updated, i.name, i.latitude, i.longitude
  FROM st s JOIN inf i ON s.station_id = i.station_id AND i.last_updated <= s.last_updated AND s.last_updated <= i.last_updated + 90
  WHERE i.name IS NOT NULL)
SELECT station_id, bikes_available, docks_available, is_renting, is_returning, last_updated, name, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC NULLS LAST, info_last_updated DESC NULLS LAST,
    bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST,
    name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM p) t
WHERE rn = 1
