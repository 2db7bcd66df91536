WITH old AS (
    SELECT loaded.* EXCLUDE (bad_cells), strftime(snapshot_ts, '%y%m%d%H%M') AS time_stamp,
           c['congestionIndex'].number AS congestion_index, c['crossTime'].number AS cross_time, c['LOS'].text AS los,
           if(c['dayOfWeek'].number IN (0, 1, 2, 3, 4, 5, 6), c['dayOfWeek'].number, NULL)::INTEGER AS day_of_week
    FROM traffic_csv_load loaded JOIN parsed_records USING (file_id, record_no)
)
SELECT * FROM (
    SELECT NULL::BIGINT AS file_id, NULL::BIGINT AS record_no, *, true AS is_new FROM segment_snapshot
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM old
)
QUALIFY segment_id IS NULL OR time_stamp IS NULL
     OR row_number() OVER (PARTITION BY segment_id, time_stamp
                           ORDER BY is_new DESC, file_id DESC, record_no DESC, snapshot_ts DESC, road_id DESC) = 1
