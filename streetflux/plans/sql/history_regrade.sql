SELECT row_id, segment_id, snapshot_ts, current_speed, free_flow_speed, congestion_index, cross_time, los, day_of_week
FROM graded_history
