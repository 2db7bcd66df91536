WITH votes AS (
    SELECT *, count(geocoded_name) OVER (PARTITION BY snapshot_ts, road_id, geocoded_name) AS name_votes,
           count(segment_id) OVER (PARTITION BY snapshot_ts, road_id, segment_id) AS id_votes
    FROM point_observations
), means AS (
    SELECT snapshot_ts, road_id,
           first(geocoded_name ORDER BY name_votes DESC, geocoded_name) AS top_name,
           first(segment_id ORDER BY id_votes DESC, segment_id) AS top_id,
           first(v.frc ORDER BY point_idx DESC) FILTER (v.frc IS NOT NULL) AS frc,
           avg(v.current_speed) AS current_speed,
           coalesce(avg(v.free_flow_speed), avg(v.current_speed)) AS free_flow_speed,
           coalesce(avg(v.jam_factor), 0) AS jam_factor, coalesce(avg(v.lane_count), 1) AS lane_count,
           coalesce(avg(v.speed_limit), 50) AS speed_limit, max(v.incident_flag) AS incident_flag
    FROM votes v
    GROUP BY snapshot_ts, road_id
)
SELECT snapshot_ts, road_id, coalesce(top_id, md5(street_name)) AS segment_id, street_name AS name,
       coalesce(top_name, street_name) AS name_vn, lat_snode AS lat, long_snode AS lon, frc AS road_type, lane_count,
       frc, current_speed, free_flow_speed, jam_factor,
       if(free_flow_speed = 0, 1, current_speed / free_flow_speed) AS congestion_index,
       0.5 / nullif(current_speed, 0) * 3600 AS cross_time,
       NULL::DOUBLE AS traffic_volume, NULL::DOUBLE AS occupancy, speed_limit, incident_flag,
       CASE WHEN congestion_index >= 0.9 THEN 'A' WHEN congestion_index >= 0.7 THEN 'B'
            WHEN congestion_index >= 0.5 THEN 'C' WHEN congestion_index >= 0.3 THEN 'D'
            WHEN congestion_index >= 0.1 THEN 'E' ELSE 'F' END AS los,
       strftime(snapshot_ts, '%y%m%d%H%M') AS time_stamp, (isodow(snapshot_ts) - 1)::INTEGER AS day_of_week
FROM means JOIN roads USING (road_id)
WHERE current_speed IS NOT NULL
