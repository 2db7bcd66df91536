WITH elements AS (
    SELECT reply_id, unnest(doc -> '$.elements[*]') AS element, generate_subscripts(doc -> '$.elements[*]', 1) AS place
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM way_replies)
    WHERE status = 200
), newest AS (
    SELECT TRY_CAST(regexp_extract((element -> '$.id')::VARCHAR, '^-?\d+$') AS BIGINT) AS way_id, reply_id,
           if(json_type(element, '$.tags.highway') = 'VARCHAR', element ->> '$.tags.highway', NULL) AS highway,
           if(json_type(element, '$.tags.maxspeed') = 'VARCHAR', element ->> '$.tags.maxspeed', NULL) AS maxspeed,
           if(json_type(element, '$.tags.name') = 'VARCHAR', element ->> '$.tags.name', NULL) AS way_name,
           element -> '$.geometry[*]' AS nodes
    FROM elements
    WHERE (element ->> '$.type') = 'way' AND way_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY reply_id DESC, place DESC) = 1
)
SELECT * FROM newest WHERE highway IS NOT NULL AND maxspeed IS NOT NULL
