WITH fields AS (
    SELECT file_id, unnest(found) AS field, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                                             '(?:"(?:[^"]|"")*"|[^,\n]*)(?:,|\r?\n)') AS found
          FROM csv_files)
), lines AS (
    SELECT file_id, place, regexp_replace(field, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(field, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM fields
), cells AS (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 2 AS record_no,
           (row_number() OVER (PARTITION BY file_id, line ORDER BY place) - 1)::INTEGER AS column_idx,
           if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS cell
    FROM (SELECT * FROM lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)
)
SELECT file_id, record_no, column_idx, column_name, cell
FROM (SELECT DISTINCT file_id, record_no FROM cells WHERE record_no >= 0)
JOIN (SELECT file_id, column_idx, cell AS column_name FROM cells WHERE record_no < 0) USING (file_id)
LEFT JOIN cells USING (file_id, record_no, column_idx)
