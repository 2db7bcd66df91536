WITH limits AS (
    SELECT way_id, maxspeed,
           CASE WHEN regexp_full_match(maxspeed, '\d+') THEN maxspeed
                WHEN regexp_matches(maxspeed, 'km/h|kph') THEN replace(replace(maxspeed, ' km/h', ''), ' kph', '')
                WHEN contains(maxspeed, 'mph') THEN replace(maxspeed, ' mph', '') END AS remainder,
           TRY_CAST(regexp_extract(remainder, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE)
               * if(contains(maxspeed, 'mph'), 1.60934::DOUBLE, 1) AS limit_kmh
    FROM tagged_ways
)
SELECT way_id, maxspeed,
       CASE WHEN remainder IS NULL THEN 'skip' WHEN limit_kmh IS NULL THEN 'abort' ELSE 'value' END AS outcome,
       limit_kmh
FROM limits
