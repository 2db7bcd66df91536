SELECT snapshot_ts, road_id, point_idx, reply_id,
       TRY_CAST((doc -> '$.flowSegmentData.currentSpeed')::VARCHAR AS DOUBLE) AS current_speed,
       TRY_CAST((doc -> '$.flowSegmentData.freeFlowSpeed')::VARCHAR AS DOUBLE) AS free_flow_speed,
       TRY_CAST((doc -> '$.flowSegmentData.jamFactor')::VARCHAR AS DOUBLE) AS jam_factor,
       nullif(if(json_type(doc, '$.flowSegmentData.frc') = 'VARCHAR', doc ->> '$.flowSegmentData.frc', NULL), '') AS frc
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM flow_replies)
WHERE status = 200 AND len(json_keys(doc, '$.flowSegmentData')) > 0
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, road_id, point_idx ORDER BY reply_id DESC) = 1
