SELECT row_id, feature, feature_idx, if(deviation = 0, 0, (filled - mean_value) / deviation) AS scaled
FROM filled_cells JOIN feature_statistics USING (feature)
