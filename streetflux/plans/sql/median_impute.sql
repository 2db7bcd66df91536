WITH wide AS (
    SELECT row_id, map(list(feature), list(filled)) AS c, (count(filled) - count(value))::INTEGER AS filled_count
    FROM filled_cells
    GROUP BY row_id
)
SELECT row_id, c['lat'] AS lat, c['lon'] AS lon, c['lane_count'] AS lane_count, c['current_speed'] AS current_speed,
       c['free_flow_speed'] AS free_flow_speed, c['jam_factor'] AS jam_factor, c['traffic_volume'] AS traffic_volume,
       c['speed_limit'] AS speed_limit, c['incident_flag'] AS incident_flag, c['day_of_week'] AS day_of_week,
       c['temperature_2m_max'] AS temperature_2m_max, c['apparent_temperature_max'] AS apparent_temperature_max,
       c['precipitation_sum'] AS precipitation_sum, c['windspeed_10m_max'] AS windspeed_10m_max, filled_count
FROM wide
