SELECT * FROM enriched_records WHERE file_id IS NOT NULL
