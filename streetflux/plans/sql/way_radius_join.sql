-- Distances are taken in the plane that touches the ellipsoid at the sample point.
WITH points AS (
    SELECT *, 1 - 0.0066943799901413165::DOUBLE * sin(radians(lat)) ^ 2 AS w,
           radians(6378.137 * (1 - 0.0066943799901413165::DOUBLE) / w ^ 1.5) AS north_km,
           radians(6378.137 / sqrt(w) * cos(radians(lat))) AS east_km
    FROM densify_roads
), edges AS (
    SELECT way_id, lat AS lat1, lon AS lon1, lead(lat, 1, lat) OVER way AS lat2, lead(lon, 1, lon) OVER way AS lon2
    FROM way_vertices
    WINDOW way AS (PARTITION BY way_id ORDER BY place)
), offsets AS (
    SELECT road_id, point_idx, way_id,
           (lon - lon1) * east_km AS x, (lat - lat1) * north_km AS y,
           (lon2 - lon1) * east_km AS dx, (lat2 - lat1) * north_km AS dy,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, (x * dx + y * dy) / (dx * dx + dy * dy)))) AS share
    FROM points JOIN edges ON lat BETWEEN least(lat1, lat2) - 0.001 AND greatest(lat1, lat2) + 0.001
), near AS (
    SELECT DISTINCT road_id, point_idx, way_id FROM offsets WHERE (x - share * dx) ^ 2 + (y - share * dy) ^ 2 <= 0.0025
)
SELECT road_id, point_idx, count(near.way_id) AS near_ways,
       min(near.way_id) FILTER (outcome <> 'skip') AS way_id,
       first(limit_kmh ORDER BY near.way_id) FILTER (outcome <> 'skip') AS map_limit
FROM points LEFT JOIN near USING (road_id, point_idx) LEFT JOIN normalize_speed_limits USING (way_id)
GROUP BY road_id, point_idx
