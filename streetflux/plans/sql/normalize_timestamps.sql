SELECT record_no AS row_id, c['timeStamp'].stamp AS parsed_ts,
       CASE WHEN c['timeStamp'].year_first IS NOT NULL THEN 'year_first'
            WHEN parsed_ts IS NOT NULL THEN 'day_first' END AS stamp_order
FROM parsed_records
WHERE file_id IS NULL
