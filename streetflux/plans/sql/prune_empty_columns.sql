WITH cells AS (
    SELECT file_id, record, unnest(json_keys(record)) AS candidate, generate_subscripts(json_keys(record), 1) AS place
    FROM (SELECT file_id, to_json(enriched) AS record FROM weather_file_enrichment enriched)
), kept AS (
    SELECT file_id, candidate, place, count(*) AS row_count
    FROM cells
    WHERE candidate NOT IN ('file_id', 'record_no')
    GROUP BY ALL
    HAVING bool_or(regexp_matches(record ->> candidate, '\S'))
)
SELECT file_id, row_count, count(*)::INTEGER AS column_count, string_agg(candidate, ',' ORDER BY place) AS kept_columns
FROM kept
GROUP BY ALL
