-- Row-level probes over the newest-per-station snapshot.
WITH flat AS (
  SELECT
    CASE WHEN json_type(j, '$.bikes_available') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.bikes_available') AS INTEGER) END AS bikes_available,
    CASE WHEN json_type(j, '$.docks_available') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.docks_available') AS INTEGER) END AS docks_available,
    CASE WHEN json_type(j, '$.is_renting') = 'BOOLEAN' THEN json_extract(j, '$.is_renting')::BOOLEAN END AS is_renting,
    CASE WHEN json_type(j, '$.is_returning') = 'BOOLEAN' THEN json_extract(j, '$.is_returning')::BOOLEAN END AS is_returning,
    CASE WHEN json_type(j, '$.last_updated') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.last_updated') AS BIGINT) END AS last_updated,
    json_extract_string(j, '$.station_id') AS station_id,
    json_extract_string(j, '$.name') AS name,
    CASE WHEN json_type(j, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.latitude')::DOUBLE END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.longitude')::DOUBLE END AS longitude
  FROM (SELECT kafka_partition, kafka_offset, kafka_ts, value,
               CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
        FROM station_records) r
), cb AS (
  SELECT CASE WHEN json_type(s, '$.free_bikes') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.free_bikes')::DOUBLE) AS INTEGER) END AS bikes_available, CASE WHEN json_type(s, '$.empty_slots') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.empty_slots')::DOUBLE) AS INTEGER) END AS docks_available,
         CASE WHEN NOT json_exists(s, '$.extra.renting') THEN true ELSE coalesce(json_type(s, '$.extra.renting') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.renting') AS DOUBLE) = 1, false) END AS is_renting, CASE WHEN NOT json_exists(s, '$.extra.returning') THEN true ELSE coalesce(json_type(s, '$.extra.returning') NOT IN ('VARCHAR', 'BOOLEAN') AND TRY_CAST(json_extract_string(s, '$.extra.returning') AS DOUBLE) = 1, false) END AS is_returning,
         floor(epoch_us(TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) / 1000000)::BIGINT AS last_updated, json_extract_string(s, '$.id') AS station_id,
         json_extract_string(s, '$.name') AS name, CASE WHEN json_type(s, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.latitude')::DOUBLE END AS latitude, CASE WHEN json_type(s, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.longitude')::DOUBLE END AS longitude
  FROM (SELECT *, unnest(json_extract(j, '$.payload.network.stations[*]')) AS s
        FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_data_sf', 'station_data_marseille')) m
        WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.network.stations') = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL
        OR (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL)
        OR json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT')), false)) x
), u AS (
  SELECT bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, latitude, longitude FROM flat UNION ALL SELECT bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, latitude, longitude FROM cb
), snap AS (
  SELECT station_id, bikes_available, docks_available, is_renting, is_returning, last_updated, name, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated DESC NULLS LAST, bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST, is_renting DESC NULLS LAST, is_returning DESC NULLS LAST, name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn FROM u) t
  WHERE rn = 1), v AS (
  SELECT
    (SELECT count(*) FROM (SELECT station_id FROM snap WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS dup,
    (SELECT count(*) FROM snap WHERE latitude IS NULL) AS nlat,
    (SELECT count(*) FROM snap WHERE longitude IS NULL) AS nlon,
    (SELECT count(*) FROM snap WHERE bikes_available < 0 OR docks_available < 0) AS neg,
    (SELECT floor(epoch(max(kafka_ts)))::BIGINT FROM (SELECT kafka_ts FROM station_records UNION ALL SELECT kafka_ts FROM feed_messages)) - (SELECT quantile_disc(last_updated, 0.5) FROM snap) AS age)
SELECT 'duplicated-station-ids' AS probe, dup > 0 AS failed, dup AS value, 'Count' AS unit FROM v
UNION ALL SELECT 'null-latitude', nlat > 0, nlat, 'Count' FROM v
UNION ALL SELECT 'null-longitude', nlon > 0, nlon, 'Count' FROM v
UNION ALL SELECT 'negative-counts', neg > 0, neg, 'Count' FROM v
UNION ALL SELECT 'station-last-updated-age', age IS NULL OR age > 600, age, 'Seconds' FROM v
