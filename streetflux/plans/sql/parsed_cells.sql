-- The cells of the CSV files and of the traffic rows, which appear as a file without an id, read in every way.
WITH cells AS (
    SELECT kind, scanned.* FROM csv_scan_strings scanned JOIN csv_files USING (file_id)
    UNION ALL BY NAME
    SELECT row_id AS record_no, 0 AS column_idx, column_name, cell
    FROM (SELECT * RENAME (segment_id AS segmentId, time_stamp AS "timeStamp") FROM traffic_rows)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT *, if(cell NOT IN ('', 'NA'), cell, NULL) AS text,
       TRY_CAST(regexp_extract(cell, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS any_size,
       if(isfinite(any_size), any_size, NULL) AS number,
       lpad(nullif(regexp_extract(cell, '(?s)^\s*(\d{1,10})(\..*|\s*)$', 1), ''), 10, '0') AS digits,
       try_strptime(digits, '%y%m%d%H%M') AS year_first,
       coalesce(year_first, try_strptime(digits, '%d%m%y%H%M')) AS stamp,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'), TRY_CAST(cell AS DATE), NULL) AS iso_date,
       if(regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'), try_strptime(cell, '%Y-%m-%dT%H:%M:%S'), NULL)
           AS iso_time
FROM cells
