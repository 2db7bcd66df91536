SELECT snapshot_ts, road_id, point_idx, lat, lon, count(DISTINCT reply_id) AS tries,
       first(status ORDER BY reply_id DESC) AS last_status
FROM (SELECT DISTINCT snapshot_ts, road_id FROM flow_replies)
JOIN densify_roads USING (road_id)
ANTI JOIN flow_ingest USING (snapshot_ts, road_id, point_idx)
LEFT JOIN flow_replies USING (snapshot_ts, road_id, point_idx)
GROUP BY ALL
