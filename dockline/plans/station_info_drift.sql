-- GBFS information versions whose position moved at least 50 m from the previous version.
WITH inf AS (
  SELECT json_extract_string(s, '$.station_id') AS station_id, json_extract_string(s, '$.name') AS name,
         CASE WHEN json_type(s, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lat')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lon')::DOUBLE END AS longitude, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_information')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_information' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
), i AS (
  SELECT station_id, last_updated, name, latitude, longitude,
         lag(name) OVER o AS pn, lag(latitude) OVER o AS pla, lag(longitude) OVER o AS plo, row_number() OVER o AS rn
  FROM inf WHERE station_id IS NOT NULL AND last_updated IS NOT NULL
  WINDOW o AS (PARTITION BY station_id ORDER BY last_updated ASC NULLS FIRST, name ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)),
v AS (
  SELECT station_id, last_updated AS valid_from, name, latitude, longitude FROM i
  WHERE rn = 1 OR name IS DISTINCT FROM pn OR latitude IS DISTINCT FROM pla OR longitude IS DISTINCT FROM plo),
p AS (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude FROM v
  WINDOW w AS (PARTITION BY station_id ORDER BY valid_from ASC NULLS FIRST, name ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)),
d AS (
  SELECT station_id, valid_from, prev_latitude, prev_longitude, latitude, longitude,
         2 * 6371008.8 * asin(sqrt(pow(sin((radians(latitude) - radians(prev_latitude)) / 2), 2)
           + cos(radians(prev_latitude)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(prev_longitude)) / 2), 2))) AS moved_meters
  FROM p)
SELECT * FROM d WHERE moved_meters >= 50
