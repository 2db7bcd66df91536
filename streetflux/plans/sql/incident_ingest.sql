SELECT reply_id, incident_idx, snapshot_ts,
       if(json_type(entry, '$.properties.id') = 'VARCHAR', entry ->> '$.properties.id', NULL) AS incident_id,
       if(json_type(entry, '$.geometry.type') = 'VARCHAR', entry ->> '$.geometry.type', NULL) AS geometry_type,
       TRY_CAST(regexp_extract((entry -> '$.properties.iconCategory')::VARCHAR, '^-?\d+$') AS INTEGER) AS icon_category,
       TRY_CAST(regexp_extract((entry -> '$.properties.magnitudeOfDelay')::VARCHAR, '^-?\d+$') AS INTEGER)
           AS magnitude_of_delay,
       if(json_type(entry, '$.properties.startTime') = 'VARCHAR', entry ->> '$.properties.startTime', NULL)
           AS start_time,
       if(json_type(entry, '$.properties.endTime') = 'VARCHAR', entry ->> '$.properties.endTime', NULL) AS end_time,
       if(json_type(entry, '$.properties.from') = 'VARCHAR', entry ->> '$.properties.from', NULL) AS from_name,
       if(json_type(entry, '$.properties.to') = 'VARCHAR', entry ->> '$.properties.to', NULL) AS to_name,
       TRY_CAST((entry -> '$.properties.length')::VARCHAR AS DOUBLE) AS length_m,
       TRY_CAST((entry -> '$.properties.delay')::VARCHAR AS DOUBLE) AS delay_s,
       if(json_type(entry, '$.properties.timeValidity') = 'VARCHAR', entry ->> '$.properties.timeValidity', NULL)
           AS time_validity,
       coalesce(json_array_length(entry, '$.properties.events'), 0)::INTEGER AS event_count
FROM incident_entries
