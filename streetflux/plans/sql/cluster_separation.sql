WITH cells AS (
    SELECT row_id, frc, feature_idx, scaled, min(row_id) OVER (PARTITION BY frc) AS first_row_id,
           avg(scaled) OVER (PARTITION BY frc, feature_idx) AS centre,
           avg(scaled) OVER (PARTITION BY feature_idx) AS middle
    FROM feature_matrix JOIN study_rows USING (row_id)
), members AS (
    SELECT first_row_id, frc, list(centre ORDER BY feature_idx) AS centres,
           sum((scaled - centre) ^ 2) AS inner_ss, sum((centre - middle) ^ 2) AS outer_ss
    FROM cells
    GROUP BY first_row_id, frc, row_id
), classes AS (
    SELECT first_row_id, frc, count(*) AS row_count, avg(sqrt(inner_ss)) AS scatter, sum(inner_ss) AS within_ss,
           sum(outer_ss) AS between_ss, first(centres) AS centre
    FROM members
    GROUP BY ALL
)
SELECT a.* EXCLUDE (centre),
       max(if(list_distance(coalesce(b.centre, a.centre), a.centre) = 0 AND b.centre IS NOT NULL, 0,
              (a.scatter + b.scatter) / list_distance(coalesce(b.centre, a.centre), a.centre))) AS worst_ratio
FROM classes a LEFT JOIN classes b ON a.first_row_id <> b.first_row_id
GROUP BY ALL
