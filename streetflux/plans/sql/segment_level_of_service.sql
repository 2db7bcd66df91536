WITH means AS (
    SELECT snapshot_ts, road_id, count(*) AS point_count, avg(f.current_speed) AS current_speed,
           coalesce(avg(f.free_flow_speed), avg(f.current_speed)) AS free_flow_speed
    FROM flow_ingest f
    GROUP BY ALL
)
SELECT *, if(free_flow_speed = 0, 1, current_speed / free_flow_speed) AS congestion_index,
       0.5 / nullif(current_speed, 0) * 3600 AS cross_time,
       CASE WHEN congestion_index >= 0.9 THEN 'A' WHEN congestion_index >= 0.7 THEN 'B'
            WHEN congestion_index >= 0.5 THEN 'C' WHEN congestion_index >= 0.3 THEN 'D'
            WHEN congestion_index >= 0.1 THEN 'E' ELSE 'F' END AS los
FROM means
WHERE current_speed IS NOT NULL
