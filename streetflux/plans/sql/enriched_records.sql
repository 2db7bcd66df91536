SELECT file_id, record_no, c['name'].cell AS name, c['segmentId'].cell AS segment_id,
       weather_date, latitude_lookup, longitude_lookup, daily.weathercode, weathercode_unit, weather_description,
       daily.* EXCLUDE (latitude_lookup, longitude_lookup, weather_date, reply_id,
                        weathercode, weathercode_unit, uv_index_max_unit)
               REPLACE (if(reply_id IS NULL, c['precipitation_sum'].number, precipitation_sum) AS precipitation_sum),
       if(reply_id IS NULL, true, NULL) AS weather_fetch_failed
FROM located_records
LEFT JOIN daily_weather_ingest daily USING (latitude_lookup, longitude_lookup, weather_date)
LEFT JOIN weather_code_labels USING (latitude_lookup, longitude_lookup, weather_date)
WHERE sources IS NOT NULL
