SELECT reply_id, (generate_subscripts(doc -> '$.incidents[*]', 1) - 1)::INTEGER AS incident_idx, snapshot_ts,
       unnest(doc -> '$.incidents[*]') AS entry
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM incident_replies)
WHERE status = 200
