SELECT row_id, batch_seq, snapshot_ts, road_id, segment_id, strftime(snapshot_ts, '%y%m%d%H%M') AS time_stamp,
       name, name_vn, lat, lon, frc, lane_count, current_speed, free_flow_speed, jam_factor, speed_limit, incident_flag
FROM (SELECT DISTINCT * FROM traffic_batches)
QUALIFY segment_id IS NULL
     OR row_number() OVER (PARTITION BY segment_id, time_stamp ORDER BY batch_seq DESC, road_id DESC, row_id DESC) = 1
