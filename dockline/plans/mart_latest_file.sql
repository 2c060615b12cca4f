-- The newest mart file and its number of data lines.
SELECT file_id, batch_id, written_at, path,
       len(list_filter(string_split(csv_text, chr(10)), lambda x, i: i > 1 AND x <> ''))::BIGINT AS data_lines
FROM mart_files ORDER BY written_at DESC, file_id DESC LIMIT 1
