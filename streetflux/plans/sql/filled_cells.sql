WITH wide AS (
    SELECT row_id, struct_pack(lat, lon, lane_count, current_speed, free_flow_speed, jam_factor, traffic_volume,
                               speed_limit, incident_flag, day_of_week, temperature_2m_max, apparent_temperature_max,
                               precipitation_sum, windspeed_10m_max) AS numbers
    FROM study_rows
), cells AS (
    SELECT row_id, unnest(json_keys(to_json(numbers))) AS feature,
           generate_subscripts(json_keys(to_json(numbers)), 1) AS place,
           unnest(to_json(numbers) ->> '$.*')::DOUBLE AS raw
    FROM wide
)
SELECT row_id, feature, place, if(isfinite(raw), raw, NULL) AS value,
       coalesce(value, median(value) OVER (PARTITION BY feature)) AS filled
FROM cells
