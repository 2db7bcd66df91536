SELECT *, if(free_flow_speed = 0, 1, current_speed / free_flow_speed) AS congestion_index,
       0.5 / nullif(current_speed, 0) * 3600 AS cross_time,
       CASE WHEN congestion_index >= 0.9 THEN 'A' WHEN congestion_index >= 0.7 THEN 'B'
            WHEN congestion_index >= 0.5 THEN 'C' WHEN congestion_index >= 0.3 THEN 'D'
            WHEN congestion_index >= 0.1 THEN 'E' ELSE 'F' END AS los,
       (isodow(snapshot_ts) - 1)::INTEGER AS day_of_week
FROM (SELECT DISTINCT * REPLACE (if(isfinite(free_flow_speed), free_flow_speed, current_speed) AS free_flow_speed)
      FROM traffic_batches WHERE isfinite(current_speed))
