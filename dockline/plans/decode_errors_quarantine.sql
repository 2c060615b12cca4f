-- Messages the drop-mode decoders reject, with the first reason.
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages
), env AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.metadata') = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT', false) AS readable FROM m
),
q AS (
  SELECT topic, kafka_partition, kafka_offset, value,
    CASE topic WHEN 'station_status' THEN CASE WHEN value IS NULL THEN 'null_value' WHEN NOT readable THEN 'invalid_json'
         WHEN json_extract_string(j, '$.metadata.producer_id') IS DISTINCT FROM 'producer_station_status' THEN 'unknown_producer'
         WHEN json_type(j, '$.payload.data.stations') IS DISTINCT FROM 'ARRAY' THEN 'no_stations'
         WHEN list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)) THEN 'station_without_id' END
               WHEN 'station_information' THEN CASE WHEN value IS NULL THEN 'null_value' WHEN NOT readable THEN 'invalid_json'
         WHEN json_extract_string(j, '$.metadata.producer_id') IS DISTINCT FROM 'producer_station_information' THEN 'unknown_producer'
         WHEN json_type(j, '$.payload.data.stations') IS DISTINCT FROM 'ARRAY' THEN 'no_stations'
         WHEN list_bool_or(list_transform(json_extract(j, '$.payload.data.stations[*]'), lambda s: json_extract_string(s, '$.station_id') IS NULL)) THEN 'station_without_id' END
               ELSE CASE WHEN value IS NULL THEN 'null_value' WHEN NOT readable THEN 'invalid_json'
         WHEN json_type(j, '$.payload.network.stations') IS DISTINCT FROM 'ARRAY' THEN 'no_stations'
         WHEN list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_extract_string(s, '$.id') IS NULL)) THEN 'station_without_id'
         WHEN list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: (NOT regexp_matches(coalesce(json_extract_string(s, '$.timestamp'), ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) IS NULL))) THEN 'bad_timestamp'
         WHEN list_bool_or(list_transform(json_extract(j, '$.payload.network.stations[*]'), lambda s: json_type(s, '$.extra') IS DISTINCT FROM 'OBJECT')) THEN 'missing_extra' END END AS reason
  FROM env WHERE topic IN ('station_status', 'station_information', 'station_data_sf', 'station_data_marseille'))
SELECT topic, kafka_partition, kafka_offset, reason, value FROM q WHERE reason IS NOT NULL
