-- The seven probes for every mart file.
WITH lines AS (
  SELECT file_id, unnest(dl) AS line, generate_subscripts(dl, 1) AS line_no
  FROM (SELECT file_id, list_filter(string_split(csv_text, chr(10)), lambda x, i: i > 1 AND x <> '') AS dl FROM mart_files) t
), fields AS (
  SELECT file_id, line_no, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS fl FROM lines
), rec AS (
  SELECT file_id, line_no::INTEGER AS line_no,
    CASE WHEN regexp_matches(fl[1], '^[+-]?[0-9]+$') THEN TRY_CAST(fl[1] AS INTEGER) END AS bikes_available, CASE WHEN regexp_matches(fl[2], '^[+-]?[0-9]+$') THEN TRY_CAST(fl[2] AS INTEGER) END AS docks_available,
    CASE WHEN lower(fl[3]) = 'true' THEN true WHEN lower(fl[3]) = 'false' THEN false END AS is_renting, CASE WHEN lower(fl[4]) = 'true' THEN true WHEN lower(fl[4]) = 'false' THEN false END AS is_returning,
    CASE WHEN regexp_matches(fl[5], '^[+-]?[0-9]+$') THEN TRY_CAST(fl[5] AS BIGINT) END AS last_updated, NULLIF(fl[6], '') AS station_id, NULLIF(fl[7], '') AS name,
    CASE WHEN regexp_matches(fl[8], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(fl[8] AS DOUBLE) END AS latitude, CASE WHEN regexp_matches(fl[9], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(fl[9] AS DOUBLE) END AS longitude
  FROM fields
), hdr AS (
  SELECT file_id, unnest(fl) AS column_name, generate_subscripts(fl, 1)::INTEGER AS position
  FROM (SELECT file_id, list_transform(regexp_extract_all(string_split(csv_text, chr(10))[1], '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS fl FROM mart_files) t
), vals AS (
  SELECT file_id, unnest(fl) AS v, generate_subscripts(fl, 1)::INTEGER AS position FROM fields
), kinds AS (
  SELECT file_id, position,
    bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
    bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_long,
    bool_and(regexp_matches(v, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) AS is_double,
    bool_and(lower(v) IN ('true', 'false')) AS is_bool
  FROM vals WHERE v <> '' GROUP BY file_id, position
), inferred AS (
  SELECT h.file_id, h.position, h.column_name,
    CASE WHEN k.is_int THEN 'INT' WHEN k.is_long THEN 'BIGINT' WHEN k.is_double THEN 'DOUBLE' WHEN k.is_bool THEN 'BOOLEAN' ELSE 'STRING' END AS inferred_type
  FROM hdr h LEFT JOIN kinds k USING (file_id, position)
), files AS (SELECT file_id FROM mart_files),
dup AS (SELECT file_id, count(*) AS n FROM (SELECT file_id, station_id FROM rec WHERE station_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) t GROUP BY 1),
rowp AS (SELECT file_id, count(*) FILTER (WHERE latitude IS NULL) AS nlat, count(*) FILTER (WHERE longitude IS NULL) AS nlon,
                count(*) FILTER (WHERE bikes_available < 0 OR docks_available < 0) AS neg,
                (SELECT floor(epoch(max(written_at)))::BIGINT FROM mart_files) - quantile_disc(last_updated, 0.5) AS age
         FROM rec GROUP BY 1),
typ AS (SELECT file_id, count(*) FILTER (WHERE inferred_type = 'DOUBLE' AND position IN (8, 9)) AS typed_ok,
               count(*) FILTER (WHERE (position = 8 AND column_name = 'latitude') OR (position = 9 AND column_name = 'longitude')) AS named_ok
        FROM inferred GROUP BY 1),
wide AS (
  SELECT f.file_id, coalesce(d.n, 0) AS dup, 2 - coalesce(t.typed_ok, 0) AS mistyped, 2 - coalesce(t.named_ok, 0) AS misnamed,
         coalesce(r.nlat, 0) AS nlat, coalesce(r.nlon, 0) AS nlon, coalesce(r.neg, 0) AS neg, r.age AS age
  FROM files f LEFT JOIN dup d USING (file_id) LEFT JOIN rowp r USING (file_id) LEFT JOIN typ t USING (file_id)
), probes AS (
  SELECT file_id, 'duplicated-station-ids' AS probe, dup > 0 AS failed, dup::BIGINT AS value, 'Count' AS unit FROM wide
  UNION ALL SELECT file_id, 'mistyped-fields', mistyped > 0, mistyped::BIGINT, 'Count' FROM wide
  UNION ALL SELECT file_id, 'misnamed-fields', misnamed > 0, misnamed::BIGINT, 'Count' FROM wide
  UNION ALL SELECT file_id, 'null-latitude', nlat > 0, nlat::BIGINT, 'Count' FROM wide
  UNION ALL SELECT file_id, 'null-longitude', nlon > 0, nlon::BIGINT, 'Count' FROM wide
  UNION ALL SELECT file_id, 'negative-counts', neg > 0, neg::BIGINT, 'Count' FROM wide
  UNION ALL SELECT file_id, 'station-last-updated-age', age IS NULL OR age > 600, age::BIGINT, 'Seconds' FROM wide
)
SELECT file_id, probe, failed, value, unit FROM probes
