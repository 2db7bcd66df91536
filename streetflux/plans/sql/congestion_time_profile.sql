SELECT segment_id, day_of_week, hour(snapshot_ts)::INTEGER AS hour_of_day, count(*) AS readings,
       avg(current_speed) AS mean_speed, avg(congestion_index) AS mean_index, max(los) AS worst_los,
       count(*) FILTER (los >= 'E') AS jammed_readings
FROM graded_history
WHERE segment_id IS NOT NULL
GROUP BY ALL
