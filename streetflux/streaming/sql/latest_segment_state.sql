SELECT segment_id, row_id, snapshot_ts, current_speed, congestion_index, los, incident_flag
FROM graded_readings
WHERE segment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY segment_id ORDER BY snapshot_ts DESC, batch_seq DESC, road_id DESC, row_id DESC)
