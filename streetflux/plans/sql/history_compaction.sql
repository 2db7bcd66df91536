SELECT *, received_rows - stored_rows AS replaced_rows
FROM (SELECT loaded.snapshot_ts::DATE AS history_date, count(DISTINCT loaded.batch_seq) AS loads,
             max(loaded.batch_seq) AS last_batch_seq, count(DISTINCT loaded.row_id) AS received_rows,
             count(DISTINCT kept.row_id) AS stored_rows
      FROM traffic_batches AS loaded
      LEFT JOIN history_merge AS kept ON kept.row_id = loaded.row_id
      GROUP BY 1)
