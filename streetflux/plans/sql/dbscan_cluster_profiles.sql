SELECT cluster_id, feature, count(*) AS row_count, avg(scaled) AS mean_scaled, avg(filled) AS mean_value
FROM dbscan_clusters JOIN feature_matrix USING (row_id) JOIN filled_cells USING (row_id, feature)
GROUP BY ALL
