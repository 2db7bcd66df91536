WITH readings AS (
    SELECT segment_id, snapshot_ts, congestion_index, los IN ('E', 'F') AS jammed,
           lag(los IN ('E', 'F')) OVER in_order AS follows_jam,
           epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER in_order) <= 1800e6 AS follows_soon,
           epoch_us(lead(snapshot_ts) OVER in_order) - epoch_us(snapshot_ts) <= 1800e6 AS followed_soon,
           lead(snapshot_ts) OVER in_order AS next_ts
    FROM history_regrade
    WHERE segment_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY segment_id ORDER BY snapshot_ts)
), counted AS (
    SELECT *, sum(if(follows_jam AND follows_soon, 0, 1)) OVER (PARTITION BY segment_id ORDER BY snapshot_ts) AS episode
    FROM readings
    WHERE jammed
)
SELECT segment_id, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS readings,
       min(congestion_index) AS min_index, last(if(followed_soon, next_ts, NULL) ORDER BY snapshot_ts) AS cleared_ts
FROM counted
GROUP BY segment_id, episode
