SELECT record_no AS row_id, * EXCLUDE (file_id, record_no) FROM enriched_records WHERE file_id IS NULL
