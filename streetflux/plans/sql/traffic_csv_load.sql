SELECT file_id, record_no,
       c['segmentId'].text AS segment_id, c['name'].text AS name, c['name_vn'].text AS name_vn,
       c['lat'].number AS lat, c['lon'].number AS lon, c['roadType'].text AS road_type,
       c['laneCount'].number AS lane_count, c['frc'].text AS frc, c['currentSpeed'].number AS current_speed,
       c['freeFlowSpeed'].number AS free_flow_speed, c['jamFactor'].number AS jam_factor,
       c['trafficVolume'].number AS traffic_volume, c['occupancy'].number AS occupancy,
       c['speedLimit'].number AS speed_limit,
       CASE c['incidentFlag'].number WHEN 0 THEN 0 WHEN 1 THEN 1 END AS incident_flag,
       c['timeStamp'].stamp AS snapshot_ts,
       (list_count([c[header].text FOR header IN [
            'lat', 'lon', 'laneCount', 'currentSpeed', 'freeFlowSpeed', 'jamFactor', 'trafficVolume', 'occupancy',
            'speedLimit', 'incidentFlag', 'timeStamp']])
        - list_count([lat, lon, lane_count, current_speed, free_flow_speed, jam_factor, traffic_volume, occupancy,
                      speed_limit, incident_flag, epoch(snapshot_ts)]))::INTEGER AS bad_cells
FROM parsed_records
WHERE kind = 'traffic'
