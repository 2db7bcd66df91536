WITH keyed AS (
    SELECT batch_seq, row_id, coalesce(strftime(snapshot_ts, '%y%m%d%H%M:') || segment_id, row_id::VARCHAR) AS reading,
           min(batch_seq) OVER (PARTITION BY reading) AS first_batch
    FROM traffic_batches
)
SELECT batch_seq, count(*) AS delivered, count(*) - count(DISTINCT row_id) AS repeated,
       count(DISTINCT row_id) - count(DISTINCT reading) AS collapsed,
       count(DISTINCT reading) FILTER (first_batch = batch_seq) AS inserted,
       count(DISTINCT reading) FILTER (first_batch < batch_seq) AS updated,
       (sum(inserted) OVER (ORDER BY batch_seq))::BIGINT AS history_rows
FROM keyed
GROUP BY batch_seq
