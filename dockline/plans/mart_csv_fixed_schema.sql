-- Mart CSV data lines bound by position to the nine record columns.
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
)
SELECT * FROM rec
