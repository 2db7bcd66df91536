SELECT *, if(current_speed <= 0 OR free_flow_speed <= 0, 0,
             TRY_CAST(round_even(lane_count * free_flow_speed * 0.8::DOUBLE, 0) AS BIGINT)) AS traffic_volume
FROM (SELECT row_id, segment_id, snapshot_ts, current_speed, free_flow_speed,
             if(isfinite(lane_count), lane_count, 1) AS lane_count
      FROM graded_history)
