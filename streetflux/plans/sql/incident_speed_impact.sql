SELECT segment_id,
       count(*) FILTER (incident_flag = 0) AS clear_readings,
       count(*) FILTER (incident_flag = 1) AS incident_readings,
       avg(current_speed) FILTER (incident_flag = 0) AS clear_speed,
       avg(current_speed) FILTER (incident_flag = 1) AS incident_speed,
       avg(congestion_index) FILTER (incident_flag = 0) AS clear_index,
       avg(congestion_index) FILTER (incident_flag = 1) AS incident_index,
       incident_speed / nullif(clear_speed, 0) AS speed_ratio
FROM graded_history
WHERE segment_id IS NOT NULL
GROUP BY segment_id
HAVING clear_readings > 0 AND incident_readings > 0
