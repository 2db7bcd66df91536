SELECT snapshot_ts, road_id, point_idx, lat, lon, current_speed, free_flow_speed, jam_factor, frc, geocoded_name,
       segment_id, lane_count, coalesce(posted.speed_limit, map_limit) AS speed_limit,
       CASE WHEN posted.speed_limit IS NOT NULL THEN 'attributes' WHEN map_limit IS NOT NULL THEN 'map' END
           AS limit_source,
       incident_flag
FROM flow_ingest
JOIN densify_roads USING (road_id, point_idx)
JOIN way_radius_join USING (road_id, point_idx)
JOIN incident_proximity_join USING (snapshot_ts, road_id, point_idx)
LEFT JOIN geocode_ingest USING (snapshot_ts, road_id, point_idx)
LEFT JOIN road_attribute_ingest posted USING (snapshot_ts, road_id, point_idx)
