-- One row per record, with a map from column names to parsed cells. The last of equal names counts.
SELECT kind, file_id, record_no,
       map(list(column_name), list(struct_pack(cell, text, number, year_first, stamp, iso_date, iso_time))) AS c
FROM (SELECT * FROM parsed_cells
      QUALIFY column_idx = max(column_idx) OVER (PARTITION BY file_id, record_no, column_name))
GROUP BY ALL
