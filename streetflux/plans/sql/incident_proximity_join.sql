SELECT snapshot_ts, road_id, point_idx, (count(km) > 0)::INTEGER AS incident_flag
FROM flow_replies
JOIN densify_roads USING (road_id, point_idx)
LEFT JOIN points_near_incidents USING (snapshot_ts, road_id, point_idx)
GROUP BY ALL
