SELECT file_id, column_idx, column_name,
       CASE WHEN count(*) = count(*) FILTER (regexp_full_match(cell, '\s*[+-]?\d{1,18}\s*')) THEN 'bigint'
            WHEN count(text) = count(number) THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) AS row_count, (count(*) OVER (PARTITION BY file_id))::INTEGER AS column_count,
       count(*) - count(text) AS missing_count
FROM parsed_cells
WHERE file_id IS NOT NULL
GROUP BY file_id, column_idx, column_name
