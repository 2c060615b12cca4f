-- Flat station records bound by field name; mistyped or absent fields are NULL.
WITH r AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM station_records
)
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
FROM r
