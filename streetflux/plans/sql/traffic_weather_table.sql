SELECT row_id, segment_id, snapshot_ts, lat, lon, frc, lane_count, current_speed, free_flow_speed, jam_factor,
       congestion_index, cross_time, speed_limit, incident_flag, los, day_of_week, weathercode, temperature_2m_max,
       temperature_2m_min, apparent_temperature_max, apparent_temperature_min, uv_index_max, precipitation_sum,
       precipitation_probability_max, windspeed_10m_max, windgusts_10m_max, winddirection_10m_dominant,
       if(reply_id IS NULL, true, NULL) AS weather_fetch_failed
FROM graded_history
LEFT JOIN daily_weather_ingest ON latitude_lookup = printf('%.4f', lat)::DOUBLE
                              AND longitude_lookup = printf('%.4f', lon)::DOUBLE AND weather_date = snapshot_ts::DATE
WHERE isfinite(lat) AND isfinite(lon)
