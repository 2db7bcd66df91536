WITH means AS (
    SELECT row_id, frc, frc IS NOT DISTINCT FROM neighbor_frc AS own,
           avg(distance) FILTER (row_id <> neighbor_id) AS mean
    FROM row_distances
    GROUP BY row_id, frc, neighbor_frc
)
SELECT row_id, frc, max(mean) FILTER (own) AS own_distance, min(mean) FILTER (NOT own) AS other_distance,
       CASE WHEN other_distance IS NULL THEN NULL
            WHEN own_distance IS NULL OR greatest(own_distance, other_distance) = 0 THEN 0
            ELSE (other_distance - own_distance) / greatest(own_distance, other_distance) END AS silhouette
FROM means
GROUP BY row_id, frc
