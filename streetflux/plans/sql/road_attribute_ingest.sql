SELECT snapshot_ts, road_id, point_idx, reply_id,
       nullif(if(json_type(doc, '$.route.properties.id') = 'VARCHAR', doc ->> '$.route.properties.id', NULL), '')
           AS segment_id,
       TRY_CAST((doc -> '$.route.properties.laneInfo.numberOfLanes')::VARCHAR AS DOUBLE) AS lane_count,
       TRY_CAST((doc -> '$.route.properties.speedLimits.value')::VARCHAR AS DOUBLE) AS speed_limit
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM attribute_replies)
WHERE status = 200 AND json_type(doc, '$.route.properties') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, road_id, point_idx ORDER BY reply_id DESC) = 1
