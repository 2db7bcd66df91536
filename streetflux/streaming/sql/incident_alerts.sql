SELECT near.incident_id, road_id, min(near.snapshot_ts) AS first_seen, max(near.snapshot_ts) AS last_seen,
       count(DISTINCT near.snapshot_ts) AS run_count
FROM points_near_incidents near JOIN incident_ingest USING (reply_id, incident_idx)
WHERE near.incident_id IS NOT NULL AND time_validity = 'present'
GROUP BY ALL
