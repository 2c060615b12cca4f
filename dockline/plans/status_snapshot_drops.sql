-- GBFS status polls missing stations that the previous poll listed.
WITH st AS (
  SELECT CASE WHEN json_type(s, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_bikes_available')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.num_docks_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_docks_available')::DOUBLE) AS INTEGER) END AS docks_available,
         coalesce(json_type(s, '$.is_renting') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_renting')::DOUBLE = 1, false) AS is_renting, coalesce(json_type(s, '$.is_returning') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_returning')::DOUBLE = 1, false) AS is_returning, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated,
         json_extract_string(s, '$.station_id') AS station_id
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_status')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_status' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
), m AS (
  SELECT DISTINCT last_updated AS poll_time, station_id FROM st WHERE station_id IS NOT NULL AND last_updated IS NOT NULL
), p AS (
  SELECT poll_time, count(*) AS stations FROM m GROUP BY poll_time
), o AS (
  SELECT poll_time, stations, lag(poll_time) OVER (ORDER BY poll_time) AS previous_poll_time,
         lag(stations) OVER (ORDER BY poll_time) AS previous_stations FROM p
), miss AS (
  SELECT o.poll_time, count(*) AS missing_stations
  FROM o JOIN m prev ON prev.poll_time = o.previous_poll_time
  LEFT JOIN m cur ON cur.poll_time = o.poll_time AND cur.station_id = prev.station_id
  WHERE cur.station_id IS NULL
  GROUP BY o.poll_time
)
SELECT o.poll_time, o.previous_poll_time, o.stations, o.previous_stations, miss.missing_stations
FROM o JOIN miss USING (poll_time)
