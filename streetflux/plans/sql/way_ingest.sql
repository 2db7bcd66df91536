SELECT way_id, reply_id, highway, maxspeed, way_name, count(lat)::INTEGER AS vertex_count,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM tagged_ways LEFT JOIN way_vertices USING (way_id)
GROUP BY ALL
