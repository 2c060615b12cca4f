-- Flat station records without redelivered copies, first arrival kept.
SELECT kafka_partition, kafka_offset, kafka_ts, value, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM station_records) t
WHERE rn = 1
