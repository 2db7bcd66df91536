SELECT latitude_lookup, longitude_lookup, weather_date, count(*) AS row_count,
       count(*) FILTER (c['timeStamp'].stamp IS NULL) AS undated_rows
FROM located_records
WHERE file_id IS NULL AND sources IS NOT NULL
GROUP BY ALL
