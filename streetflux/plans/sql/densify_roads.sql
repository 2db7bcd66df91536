WITH spans AS (
    SELECT *, if(length_km <= 0.5, 0, floor(length_km / 0.5))::INTEGER + 1 AS parts
    FROM roads JOIN road_length_km USING (road_id)
    WHERE is_valid
)
SELECT road_id, point_idx,
       if(point_idx = parts, lat_enode, lat_snode + (lat_enode - lat_snode) / parts * point_idx) AS lat,
       if(point_idx = parts, long_enode, long_snode + (long_enode - long_snode) / parts * point_idx) AS lon
FROM (SELECT *, unnest(range(parts + 1))::INTEGER AS point_idx FROM spans)
