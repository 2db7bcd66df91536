WITH names AS (
    SELECT road_id, first(geocoded_name ORDER BY votes DESC, geocoded_name) AS top_name,
           count(DISTINCT geocoded_name) AS variants
    FROM (SELECT *, count(*) OVER (PARTITION BY road_id, geocoded_name) AS votes FROM geocode_ingest)
    GROUP BY road_id
), ids AS (
    SELECT road_id, first(segment_id ORDER BY votes DESC, segment_id) AS top_id, count(DISTINCT segment_id) AS variants,
           avg(lane_count) AS lanes, avg(speed_limit) AS posted
    FROM (SELECT *, count(segment_id) OVER (PARTITION BY road_id, segment_id) AS votes FROM road_attribute_ingest)
    GROUP BY road_id
)
SELECT road_id, street_name AS name, coalesce(top_name, street_name) AS name_vn,
       coalesce(top_id, md5(street_name)) AS segment_id,
       coalesce(names.variants, 0) AS name_variants, coalesce(ids.variants, 0) AS id_variants,
       coalesce(lanes, 1) AS lane_count, coalesce(posted, 50) AS speed_limit
FROM roads LEFT JOIN names USING (road_id) LEFT JOIN ids USING (road_id)
