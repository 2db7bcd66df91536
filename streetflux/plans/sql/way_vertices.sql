SELECT way_id, place,
       TRY_CAST((node -> '$.lat')::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST((node -> '$.lon')::VARCHAR AS DOUBLE) AS lon
FROM (SELECT way_id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS place FROM tagged_ways)
WHERE lat IS NOT NULL AND lon IS NOT NULL
