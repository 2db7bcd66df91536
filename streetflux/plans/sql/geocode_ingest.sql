SELECT snapshot_ts, road_id, point_idx, reply_id, doc ->> '$.addresses[0].address.streetName' AS geocoded_name
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM geocode_replies)
WHERE json_type(doc, '$.addresses[0].address.streetName') = 'VARCHAR' AND geocoded_name <> ''
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, road_id, point_idx ORDER BY reply_id DESC) = 1
