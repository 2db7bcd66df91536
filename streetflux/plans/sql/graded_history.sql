SELECT * FROM graded_readings SEMI JOIN history_merge USING (row_id)
