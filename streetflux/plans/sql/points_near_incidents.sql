WITH pairs AS (
    SELECT reply_id, incident_idx, snapshot_ts, incident_id, road_id, point_idx,
           radians(p.lat + v.lat) / 2 AS middle,
           1 - 0.0066943799901413165::DOUBLE * sin(middle) ^ 2 AS w,
           6378.137 * sqrt((radians(p.lat - v.lat) * (1 - 0.0066943799901413165::DOUBLE) / w ^ 1.5) ^ 2
                           + (radians(p.lon - v.lon) * cos(middle) / sqrt(w)) ^ 2) AS km
    FROM densify_roads p JOIN incident_vertices v ON v.lat BETWEEN p.lat - 0.005 AND p.lat + 0.005
)
SELECT * EXCLUDE (middle, w) FROM pairs WHERE km < 0.5
