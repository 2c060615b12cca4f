-- Permissive GBFS status: e-bikes added to bikes, any producer, unreadable messages skipped.
SELECT json_extract_string(s, '$.station_id') AS station_id, CASE WHEN json_type(s, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_bikes_available')::DOUBLE) AS INTEGER) END + CASE WHEN json_type(s, '$.num_ebikes_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_ebikes_available')::DOUBLE) AS INTEGER) END AS bikes_available,
       CASE WHEN json_type(s, '$.num_docks_available') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(json_extract(s, '$.num_docks_available')::DOUBLE) AS INTEGER) END AS docks_available,
       CASE WHEN json_type(s, '$.is_renting') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.is_renting')::DOUBLE = 1 END AS is_renting,
       CASE WHEN json_type(s, '$.is_returning') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(s, '$.is_returning')::DOUBLE = 1 END AS is_returning,
       CASE WHEN json_type(j, '$.payload.last_updated') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.payload.last_updated')::BIGINT END AS last_updated
FROM (SELECT *, unnest(json_extract(j, '$.payload.data.stations[*]')) AS s
      FROM (SELECT topic, kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_messages WHERE topic IN ('station_status')) m
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT' AND json_type(j, '$.payload.data.stations') = 'ARRAY') x
