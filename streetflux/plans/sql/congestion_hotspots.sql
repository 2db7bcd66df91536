WITH RECURSIVE sites AS (
    SELECT min(row_id) AS site_id, lat, lon, count(*) AS readings
    FROM graded_history
    WHERE los >= 'E' AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY lat, lon
), near AS (
    SELECT a.site_id, b.site_id AS other_id, b.readings, radians(a.lat + b.lat) / 2 AS middle,
           1 - 0.0066943799901413165::DOUBLE * sin(middle) ^ 2 AS w
    FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE 6378.137 * sqrt((radians(a.lat - b.lat) * (1 - 0.0066943799901413165::DOUBLE) / w ^ 1.5) ^ 2
                          + (radians(a.lon - b.lon) * cos(middle) / sqrt(w)) ^ 2) <= 0.5
), cores AS (
    SELECT site_id FROM near GROUP BY site_id HAVING sum(readings) >= 10
), reached(site_id, origin) AS (
    SELECT site_id, site_id FROM cores
    UNION
    SELECT other_id, origin FROM reached JOIN cores USING (site_id) JOIN near USING (site_id)
)
SELECT site_id, lat, lon, readings,
       CASE WHEN bool_or(origin = site_id) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS hotspot_id
FROM sites LEFT JOIN reached USING (site_id)
GROUP BY site_id, lat, lon, readings
