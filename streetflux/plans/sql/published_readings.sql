SELECT snapshot_ts::DATE AS data_date, row_id, named.segment_id, name, name_vn, time_stamp, named.lat, named.lon,
       named.frc, named.lane_count, wide.current_speed, wide.free_flow_speed, named.jam_factor, congestion_index,
       cross_time, named.speed_limit, named.incident_flag, los, day_of_week, weathercode, temperature_2m_max,
       temperature_2m_min, apparent_temperature_max, apparent_temperature_min, uv_index_max, precipitation_sum,
       precipitation_probability_max, windspeed_10m_max, windgusts_10m_max, winddirection_10m_dominant,
       weather_fetch_failed
FROM traffic_weather_table AS wide
JOIN history_csv_export AS named USING (row_id)
