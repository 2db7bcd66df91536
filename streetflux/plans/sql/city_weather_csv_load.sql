WITH typed AS (
    SELECT file_id, record_no, c, struct_pack(
           name := c['name'].text, datetime := c['datetime'].iso_date, tempmax := c['tempmax'].number,
           tempmin := c['tempmin'].number, "temp" := c['temp'].number, feelslikemax := c['feelslikemax'].number,
           feelslikemin := c['feelslikemin'].number, feelslike := c['feelslike'].number, dew := c['dew'].number,
           humidity := c['humidity'].number, precip := c['precip'].number, precipprob := c['precipprob'].number,
           precipcover := c['precipcover'].number, preciptype := c['preciptype'].text, snow := c['snow'].number,
           snowdepth := c['snowdepth'].number, windgust := c['windgust'].number, windspeed := c['windspeed'].number,
           winddir := c['winddir'].number, sealevelpressure := c['sealevelpressure'].number,
           cloudcover := c['cloudcover'].number, visibility := c['visibility'].number,
           solarradiation := c['solarradiation'].number, solarenergy := c['solarenergy'].number,
           uvindex := c['uvindex'].number, severerisk := c['severerisk'].number, sunrise := c['sunrise'].iso_time,
           sunset := c['sunset'].iso_time, moonphase := c['moonphase'].number, conditions := c['conditions'].text,
           description := c['description'].text, icon := c['icon'].text, stations := c['stations'].text) AS day
    FROM parsed_records
    WHERE kind = 'weather'
)
SELECT file_id, record_no, unnest(day),
       len([header FOR header IN json_keys(to_json(day))
            IF c[header].text IS NOT NULL AND (to_json(day) ->> header) IS NULL])::INTEGER AS bad_cells
FROM typed
