SELECT latitude_lookup, longitude_lookup, weather_date, row_count, count(DISTINCT reply_id) AS tries,
       first(status ORDER BY reply_id DESC) AS last_status
FROM distinct_weather_keys
ANTI JOIN daily_weather_ingest USING (latitude_lookup, longitude_lookup, weather_date)
LEFT JOIN weather_replies USING (latitude_lookup, longitude_lookup, weather_date)
GROUP BY ALL
