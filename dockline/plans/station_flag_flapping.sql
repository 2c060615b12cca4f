-- Station-hours where the renting or returning flag flipped at least twice between consecutive records.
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
), d AS (SELECT DISTINCT * FROM flat WHERE station_id IS NOT NULL AND last_updated IS NOT NULL), o AS (
  SELECT *, lag(is_renting) OVER w AS pr, lag(is_returning) OVER w AS pt, lag(last_updated) OVER w AS pl
  FROM d
  WINDOW w AS (PARTITION BY station_id ORDER BY last_updated ASC NULLS FIRST, bikes_available ASC NULLS FIRST, docks_available ASC NULLS FIRST,
               is_renting ASC NULLS FIRST, is_returning ASC NULLS FIRST, name ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)
), h AS (
  SELECT station_id, (floor(last_updated / 3600) * 3600)::BIGINT AS hour_start, count(*) AS records,
         count(*) FILTER (WHERE pl IS NOT NULL AND is_renting IS DISTINCT FROM pr) AS renting_flips,
         count(*) FILTER (WHERE pl IS NOT NULL AND is_returning IS DISTINCT FROM pt) AS returning_flips
  FROM o GROUP BY 1, 2)
SELECT * FROM h WHERE renting_flips >= 2 OR returning_flips >= 2
