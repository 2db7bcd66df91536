WITH earlier AS (SELECT * FROM traffic_weather_table WHERE snapshot_ts < '2025-11-01')
SELECT row_id, segment_id, snapshot_ts, congestion_index,
       coalesce(usual, (SELECT median(congestion_index) FROM earlier)) AS baseline_index
FROM traffic_weather_table
LEFT JOIN (SELECT segment_id, median(congestion_index) AS usual FROM earlier GROUP BY 1) USING (segment_id)
WHERE snapshot_ts >= '2025-11-01' AND EXISTS (SELECT 1 FROM earlier)
