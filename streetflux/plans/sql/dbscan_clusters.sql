WITH RECURSIVE near AS (
    SELECT row_id, neighbor_id FROM row_distances WHERE distance <= 0.5
), cores AS (
    SELECT row_id FROM near GROUP BY row_id HAVING count(*) >= 10
), reached(row_id, origin) AS (
    SELECT row_id, row_id FROM cores
    UNION
    SELECT neighbor_id, origin FROM reached JOIN cores USING (row_id) JOIN near USING (row_id)
)
SELECT row_id, if(count(origin) = 0, -1, dense_rank() OVER (ORDER BY min(origin)) - 1) AS cluster_id,
       CASE WHEN bool_or(origin = row_id) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role
FROM study_rows LEFT JOIN reached USING (row_id)
GROUP BY row_id
