SELECT reply_id, incident_idx, v.snapshot_ts, v.incident_id, count(*)::INTEGER AS vertex_count,
       count_if(lat BETWEEN 10.3 AND 11.2 AND lon BETWEEN 106.3 AND 107.1)::INTEGER AS vertices_inside
FROM incident_vertices v JOIN incident_ingest USING (reply_id, incident_idx)
WHERE time_validity = 'present'
GROUP BY ALL
HAVING vertices_inside > 0
