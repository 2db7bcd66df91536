WITH totals AS (
    SELECT count(frc) AS n_clusters, count(*) AS k, sum(row_count) AS n, avg(worst_ratio) AS mean_ratio,
           sum(between_ss) AS b, sum(within_ss) AS w, n_clusters >= 2 AND k < n AS scorable
    FROM cluster_separation
)
SELECT n_clusters, if(scorable, (SELECT avg(silhouette) FROM silhouette_by_row), NULL) AS silhouette,
       if(scorable, mean_ratio, NULL) AS davies_bouldin,
       if(scorable, if(w = 0, 1, (b / (k - 1)) / (w / (n - k))), NULL) AS calinski_harabasz
FROM totals
