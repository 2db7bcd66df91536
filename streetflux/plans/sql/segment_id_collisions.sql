WITH stamps AS (
    SELECT segment_id, count(DISTINCT road_id) AS rivals
    FROM traffic_batches
    GROUP BY segment_id, strftime(snapshot_ts, '%y%m%d%H%M')
), losses AS (
    SELECT segment_id, count_if(rivals > 1)::BIGINT AS colliding_stamps, sum(rivals - 1)::BIGINT AS lost_readings
    FROM stamps
    GROUP BY segment_id
)
SELECT segment_id, count(DISTINCT road_id) AS road_count, min(road_id) AS first_road_id, colliding_stamps,
       lost_readings, coalesce(bool_or(segment_id = md5(name)), false) AS from_name
FROM traffic_batches JOIN losses USING (segment_id)
GROUP BY ALL
HAVING road_count > 1
