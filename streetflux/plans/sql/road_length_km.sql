-- Vincenty's fixed-point iteration, which converges for all but nearly antipodal nodes.
WITH RECURSIVE checked AS (
    SELECT *, 1 / 298.257223563::DOUBLE AS f,
           coalesce(abs(lat_snode) <= 90 AND abs(lat_enode) <= 90
                    AND abs(long_snode) <= 180 AND abs(long_enode) <= 180, false) AS is_valid
    FROM roads
), solved(road_id, f, u1, u2, span, step, turn, km) AS (
    SELECT road_id, f, atan((1 - f) * tan(radians(lat_snode))), atan((1 - f) * tan(radians(lat_enode))),
           radians(long_enode - long_snode), 0, radians(long_enode - long_snode), 0::DOUBLE
    FROM checked WHERE is_valid
    UNION ALL
    SELECT road_id, f, u1, u2, span, step + 1,
           span + (1 - c) * f * sin_a * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid * mid - 1))),
           6378.137 * (1 - f) * a * (arc - b * sin(arc) * (mid + b / 4 * (cos(arc) * (2 * mid * mid - 1)
               - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid * mid - 3))))
    FROM (
        SELECT *, sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS sin_arc,
               atan2(sin_arc, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS arc,
               if(sin_arc = 0, 0, cos(u1) * cos(u2) * sin(turn) / sin_arc) AS sin_a,
               1 - sin_a * sin_a AS cos2_a,
               if(cos2_a = 0, 0, cos(arc) - 2 * sin(u1) * sin(u2) / cos2_a) AS mid,
               f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
               cos2_a * (1 / (1 - f) ^ 2 - 1) AS v,
               1 + v / 16384 * (4096 + v * (v * (320 - 175 * v) - 768)) AS a,
               v / 1024 * (256 + v * (v * (74 - 47 * v) - 128)) AS b
        FROM solved WHERE step < 8
    )
)
SELECT road_id, is_valid, km AS length_km
FROM checked LEFT JOIN (SELECT road_id, km FROM solved WHERE step = 8) USING (road_id)
