SELECT feature, (row_number() OVER (ORDER BY place) - 1)::INTEGER AS feature_idx, median(value) AS median_value,
       avg(filled) AS mean_value, if(min(value) = max(value), 0, stddev_pop(filled)) AS deviation
FROM filled_cells
GROUP BY feature, place
HAVING count(value) > 0
