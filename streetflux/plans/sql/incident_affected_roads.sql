SELECT snapshot_ts, incident_id, count(DISTINCT road_id) AS road_count,
       count(DISTINCT (road_id, point_idx)) FILTER (road_id IS NOT NULL) AS point_count, min(km) AS nearest_km
FROM incident_ingest LEFT JOIN points_near_incidents USING (snapshot_ts, incident_id)
WHERE incident_id IS NOT NULL
GROUP BY ALL
