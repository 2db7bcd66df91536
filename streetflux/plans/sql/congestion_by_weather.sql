SELECT weathercode, los, weather_description, count(*) AS readings, count(DISTINCT segment_id) AS segments,
       count(*) / sum(count(*)) OVER (PARTITION BY weathercode) AS share,
       avg(current_speed) AS mean_speed, avg(precipitation_sum) AS mean_precipitation
FROM traffic_weather_table
JOIN (SELECT DISTINCT weathercode, weather_description FROM weather_code_labels) USING (weathercode)
GROUP BY weathercode, los, weather_description
