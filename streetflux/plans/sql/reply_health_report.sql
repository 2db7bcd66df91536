WITH landed AS (
    SELECT 'flow' AS service, reply_id, received_ts, status, body FROM flow_replies
    UNION ALL SELECT 'geocode' AS service, reply_id, received_ts, status, body FROM geocode_replies
    UNION ALL SELECT 'attribute' AS service, reply_id, received_ts, status, body FROM attribute_replies
    UNION ALL SELECT 'way' AS service, reply_id, received_ts, status, body FROM way_replies
    UNION ALL SELECT 'incident' AS service, reply_id, received_ts, status, body FROM incident_replies
    UNION ALL SELECT 'weather' AS service, reply_id, received_ts, status, body FROM weather_replies
)
SELECT service, received_ts::DATE AS received_date,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'other_status'
            WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN len(json_keys(TRY_CAST(body AS JSON))) = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       count(*) AS deliveries, count(DISTINCT reply_id) AS replies
FROM landed
GROUP BY ALL
