WITH newest AS (
    SELECT * FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM weather_replies)
    WHERE status BETWEEN 200 AND 399 AND len(json_keys(doc)) > 0
    QUALIFY row_number() OVER (PARTITION BY latitude_lookup, longitude_lookup, weather_date ORDER BY reply_id DESC) = 1
), members AS (
    SELECT reply_id, field, doc -> 'daily' -> field -> '$[0]' AS value, doc -> 'daily_units' -> field AS unit
    FROM (SELECT *, unnest(list_distinct(list_concat(json_keys(doc, 'daily'), json_keys(doc, 'daily_units')))) AS field
          FROM newest)
), typed AS (
    SELECT reply_id, map(list(field), list({
               'whole': TRY_CAST(trunc(TRY_CAST((value)::VARCHAR AS DOUBLE)) AS INTEGER),
               'number': TRY_CAST((value)::VARCHAR AS DOUBLE),
               'text': if(json_type(value, '$') = 'VARCHAR', value ->> '$', NULL),
               'unit': nullif(if(json_type(unit, '$') = 'VARCHAR', unit ->> '$', NULL), '')})) AS daily
    FROM members
    GROUP BY reply_id
)
SELECT latitude_lookup, longitude_lookup, weather_date, reply_id,
       daily['weathercode'].whole AS weathercode, daily['weathercode'].unit AS weathercode_unit,
       daily['temperature_2m_max'].number AS temperature_2m_max,
       daily['temperature_2m_max'].unit AS temperature_2m_max_unit,
       daily['temperature_2m_min'].number AS temperature_2m_min,
       daily['temperature_2m_min'].unit AS temperature_2m_min_unit,
       daily['apparent_temperature_max'].number AS apparent_temperature_max,
       daily['apparent_temperature_max'].unit AS apparent_temperature_max_unit,
       daily['apparent_temperature_min'].number AS apparent_temperature_min,
       daily['apparent_temperature_min'].unit AS apparent_temperature_min_unit, daily['sunrise'].text AS sunrise,
       daily['sunrise'].unit AS sunrise_unit, daily['sunset'].text AS sunset, daily['sunset'].unit AS sunset_unit,
       daily['uv_index_max'].number AS uv_index_max, daily['uv_index_max'].unit AS uv_index_max_unit,
       daily['precipitation_sum'].number AS precipitation_sum,
       daily['precipitation_sum'].unit AS precipitation_sum_unit,
       daily['precipitation_probability_max'].number AS precipitation_probability_max,
       daily['precipitation_probability_max'].unit AS precipitation_probability_max_unit,
       daily['windspeed_10m_max'].number AS windspeed_10m_max,
       daily['windspeed_10m_max'].unit AS windspeed_10m_max_unit,
       daily['windgusts_10m_max'].number AS windgusts_10m_max,
       daily['windgusts_10m_max'].unit AS windgusts_10m_max_unit,
       daily['winddirection_10m_dominant'].number AS winddirection_10m_dominant,
       daily['winddirection_10m_dominant'].unit AS winddirection_10m_dominant_unit, daily['time'].text AS time,
       daily['time'].unit AS time_unit
FROM newest LEFT JOIN typed USING (reply_id)
