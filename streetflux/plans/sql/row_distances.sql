WITH vectors AS (
    SELECT row_id, frc, list(scaled ORDER BY feature_idx) AS vector
    FROM feature_matrix JOIN study_rows USING (row_id)
    GROUP BY ALL
)
SELECT a.row_id, a.frc, b.row_id AS neighbor_id, b.frc AS neighbor_frc, list_distance(a.vector, b.vector) AS distance
FROM vectors a, vectors b
