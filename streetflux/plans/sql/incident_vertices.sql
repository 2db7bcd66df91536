WITH shapes AS (
    SELECT reply_id, incident_idx,
           CASE entry ->> '$.geometry.type' WHEN 'Point' THEN [entry -> '$.geometry.coordinates']
                                            WHEN 'LineString' THEN entry -> '$.geometry.coordinates[*]' END AS pairs
    FROM incident_entries
), positions AS (
    SELECT reply_id, incident_idx, (generate_subscripts(pairs, 1) - 1)::INTEGER AS vertex_idx, unnest(pairs) AS pair
    FROM shapes
)
SELECT reply_id, incident_idx, vertex_idx, snapshot_ts, incident_id,
       TRY_CAST((pair -> '$[1]')::VARCHAR AS DOUBLE) AS lat, TRY_CAST((pair -> '$[0]')::VARCHAR AS DOUBLE) AS lon
FROM positions JOIN incident_ingest USING (reply_id, incident_idx)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
