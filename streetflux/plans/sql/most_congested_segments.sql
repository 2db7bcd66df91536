SELECT snapshot_ts::DATE AS traffic_date,
       (row_number() OVER (PARTITION BY traffic_date ORDER BY round(avg(congestion_index), 9), segment_id))::INTEGER
           AS day_rank,
       segment_id, count(*) AS readings, avg(congestion_index) AS mean_index
FROM graded_history
WHERE segment_id IS NOT NULL
GROUP BY traffic_date, segment_id
QUALIFY day_rank <= 20
