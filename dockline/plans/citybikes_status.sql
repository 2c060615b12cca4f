-- CityBikes v2 status of the San Francisco feed; both flag keys required.
SELECT CASE WHEN json_type(s, '$.free_bikes') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.free_bikes')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.empty_slots') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.empty_slots')::DOUBLE) AS INTEGER) END AS docks_available,
         coalesce(json_type(s, '$.extra.renting') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.renting') AS DOUBLE) = 1, false) AS is_renting, coalesce(json_type(s, '$.extra.returning') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.returning') AS DOUBLE) = 1, false) AS is_returning,
         floor(epoch_us(TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) / 1000000)::BIGINT AS last_updated, json_extract_string(s, '$.id') AS station_id
  FROM (SELECT *, unnest(json_extract(j, '$.payload.network.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_data_sf')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.network.stations') = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL
        OR (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL)
        OR json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT'
        OR NOT json_exists(s, '$.extra.renting') OR NOT json_exists(s, '$.extra.returning'))), false) AND json_extract_string(j, '$.metadata.producer_id') = 'producer_station-san_francisco') x
