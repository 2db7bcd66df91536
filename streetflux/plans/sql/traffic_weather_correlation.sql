WITH cells AS (
    SELECT row_id, measure, if(isfinite(raw), raw, NULL) AS value,
           coalesce(value, median(value) OVER (PARTITION BY measure)) AS filled,
           measure IN ('current_speed', 'congestion_index', 'cross_time', 'jam_factor') AS is_traffic
    FROM traffic_weather_table UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        current_speed, congestion_index, cross_time, jam_factor, temperature_2m_max, temperature_2m_min,
        apparent_temperature_max, apparent_temperature_min, uv_index_max, precipitation_sum,
        precipitation_probability_max, windspeed_10m_max, windgusts_10m_max, winddirection_10m_dominant))
)
SELECT t.measure AS traffic_measure, w.measure AS weather_measure,
       if(min(t.filled) < max(t.filled) AND min(w.filled) < max(w.filled), corr(t.filled, w.filled), NULL) AS r,
       count(t.value + w.value) AS complete_rows
FROM cells t JOIN cells w USING (row_id)
WHERE t.is_traffic AND NOT w.is_traffic
GROUP BY ALL
