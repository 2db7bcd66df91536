SELECT kind, dense_rank() OVER (PARTITION BY kind ORDER BY file_id, record_no) - 1 AS row_position,
       file_id, column_idx, column_name, cell
FROM csv_scan_strings JOIN csv_files USING (file_id)
WHERE kind IN ('traffic', 'weather')
QUALIFY row_position < 5 OR (kind = 'traffic' AND row_position = 49)
