-- Each GBFS station's newest name and position, first sighting and versions.
WITH inf AS (
  SELECT json_extract_string(s, '$.station_id') AS station_id, json_extract_string(s, '$.name') AS name,
         CASE WHEN json_type(s, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lat')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lon')::DOUBLE END AS longitude, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_information')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_information' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
), i AS (SELECT * FROM inf WHERE station_id IS NOT NULL), n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC NULLS LAST, name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM i) t WHERE rn = 1),
e AS (SELECT station_id, min(last_updated) AS first_seen, count(DISTINCT (name, latitude, longitude)) AS versions FROM i GROUP BY station_id)
SELECT n.station_id, n.name, n.latitude, n.longitude, n.last_updated, e.first_seen, e.versions FROM n JOIN e USING (station_id)
