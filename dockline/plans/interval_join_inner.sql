-- Routed status paired with named routed information of the preceding 90 seconds.
WITH st AS (
  SELECT CASE WHEN json_type(s, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_bikes_available')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.num_docks_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_docks_available')::DOUBLE) AS INTEGER) END AS docks_available,
         coalesce(json_type(s, '$.is_renting') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_renting')::DOUBLE = 1, false) AS is_renting, coalesce(json_type(s, '$.is_returning') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(s, '$.is_returning')::DOUBLE = 1, false) AS is_returning, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated,
         json_extract_string(s, '$.station_id') AS station_id
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_status', 'station_data_sf')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_status' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
  UNION ALL
  SELECT CASE WHEN json_type(s, '$.free_bikes') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.free_bikes')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.empty_slots') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.empty_slots')::DOUBLE) AS INTEGER) END AS docks_available,
         coalesce(json_type(s, '$.extra.renting') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.renting') AS DOUBLE) = 1, false) AS is_renting, coalesce(json_type(s, '$.extra.returning') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.returning') AS DOUBLE) = 1, false) AS is_returning,
         floor(epoch_us(TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) / 1000000)::BIGINT AS last_updated, json_extract_string(s, '$.id') AS station_id
  FROM (SELECT *, unnest(json_extract(j, '$.payload.network.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_status', 'station_data_sf')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.network.stations') = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL
        OR (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL)
        OR json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT'
        OR NOT json_exists(s, '$.extra.renting') OR NOT json_exists(s, '$.extra.returning'))), false) AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station-san_francisco') x
), inf AS (
  SELECT json_extract_string(s, '$.station_id') AS station_id, json_extract_string(s, '$.name') AS name,
         CASE WHEN json_type(s, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lat')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.lon')::DOUBLE END AS longitude, CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
  FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_information', 'station_data_sf')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY' AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station_information' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)), false)) x
  UNION ALL
  SELECT json_extract_string(s, '$.id') AS station_id, json_extract_string(s, '$.name') AS name,
         CASE WHEN json_type(s, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.latitude')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.longitude')::DOUBLE END AS longitude, floor(epoch_us(TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) / 1000000)::BIGINT AS last_updated
  FROM (SELECT *, unnest(json_extract(j, '$.payload.network.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_information', 'station_data_sf')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.network.stations') = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL
        OR (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL)
        OR json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT'
        OR NOT json_exists(s, '$.extra.renting') OR NOT json_exists(s, '$.extra.returning'))), false) AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station-san_francisco') x
)
SELECT s.bikes_available, s.docks_available, s.is_renting, s.is_returning, s.last_updated, s.station_id, i.last_updated AS info_last_updated, i.name, i.latitude, i.longitude
FROM st s JOIN inf i ON s.station_id = i.station_id AND i.last_updated <= s.last_updated AND s.last_updated <= i.last_updated + 90
WHERE i.name IS NOT NULL
