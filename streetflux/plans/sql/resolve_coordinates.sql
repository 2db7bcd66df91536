SELECT record_no AS row_id, sources IS NOT NULL AS located, lat, lon, sources[1] AS lat_source, sources[2] AS lon_source
FROM located_records
WHERE file_id IS NULL
