SELECT k_distance AS eps, 20 AS min_samples, (curve_position + 1) / count(*) OVER () AS core_share
FROM k_distance_curve
ORDER BY k_distance - (max(k_distance) OVER () - min(k_distance) OVER ())
                          * curve_position / max(curve_position) OVER (),
         curve_position
LIMIT 1
