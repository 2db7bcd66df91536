WITH aliased AS (
    SELECT *, [n FOR n IN ['lat', 'latitude', 'lat_start', 'latitude_start'] IF c[n].number IS NOT NULL][1] AS north,
           [n FOR n IN ['lon', 'longitude', 'lon_start', 'longitude_start'] IF c[n].number IS NOT NULL][1] AS east
    FROM parsed_records
    WHERE file_id IS NULL OR kind = 'traffic'
)
SELECT *, CASE WHEN north IS NOT NULL AND east IS NOT NULL THEN [north, east]
               WHEN c['lat_end'].number + c['lon_end'].number IS NOT NULL THEN ['lat_end', 'lon_end'] END AS sources,
       c[sources[1]].number AS lat, c[sources[2]].number AS lon,
       printf('%.4f', lat)::DOUBLE AS latitude_lookup, printf('%.4f', lon)::DOUBLE AS longitude_lookup,
       coalesce(c['timeStamp'].stamp::DATE, DATE '2025-11-14') AS weather_date
FROM aliased
