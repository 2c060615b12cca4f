-- CityBikes v2 station records of every registered network, tagged by network.
WITH reg AS (SELECT DISTINCT topic, network_id FROM feed_registry WHERE dialect = 'citybikes_v2'),
m AS (SELECT f.*, r.network_id FROM feed_messages f JOIN reg r USING (topic))
SELECT network_id, bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, latitude, longitude FROM (
  SELECT network_id, CASE WHEN json_type(s, '$.free_bikes') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.free_bikes')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.empty_slots') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.empty_slots')::DOUBLE) AS INTEGER) END AS docks_available,
         CASE WHEN NOT json_exists(s, '$.extra.renting') THEN true ELSE coalesce(json_type(s, '$.extra.renting') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.renting') AS DOUBLE) = 1, false) END AS is_renting, CASE WHEN NOT json_exists(s, '$.extra.returning') THEN true ELSE coalesce(json_type(s, '$.extra.returning') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.returning') AS DOUBLE) = 1, false) END AS is_returning,
         floor(epoch_us(TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) / 1000000)::BIGINT AS last_updated, json_extract_string(s, '$.id') AS station_id,
         json_extract_string(s, '$.name') AS name, CASE WHEN json_type(s, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.latitude')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.longitude')::DOUBLE END AS longitude
  FROM (SELECT *, unnest(json_extract(j, '$.payload.network.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value, network_id,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM m) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.network.stations') = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL
        OR (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL)
        OR json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT')), false)) x
) t
