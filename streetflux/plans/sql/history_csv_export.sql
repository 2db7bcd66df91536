SELECT row_id, nullif(segment_id, '') AS segment_id, nullif(name, '') AS name, nullif(name_vn, '') AS name_vn,
       if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon,
       if(isnan(lane_count), NULL, lane_count) AS lane_count, nullif(frc, '') AS frc,
       if(isnan(current_speed), NULL, current_speed) AS current_speed,
       if(isnan(free_flow_speed), NULL, free_flow_speed) AS free_flow_speed,
       if(isnan(jam_factor), NULL, jam_factor) AS jam_factor, if(isnan(speed_limit), NULL, speed_limit) AS speed_limit,
       incident_flag, time_stamp
FROM history_merge
