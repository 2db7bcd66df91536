-- The labels are the Vietnamese descriptions of the WMO weather codes.
SELECT latitude_lookup, longitude_lookup, weather_date, weathercode,
       CASE weathercode
            WHEN 0 THEN 'Trời quang, không mây'
            WHEN 1 THEN 'Trời quang, ít mây thay đổi'
            WHEN 2 THEN 'Trời quang, có mây rải rác'
            WHEN 3 THEN 'Trời nhiều mây'
            WHEN 45 THEN 'Sương mù'
            WHEN 48 THEN 'Sương mù trắng xóa'
            WHEN 51 THEN 'Mưa phùn nhẹ'
            WHEN 53 THEN 'Mưa phùn vừa'
            WHEN 55 THEN 'Mưa phùn dày'
            WHEN 61 THEN 'Mưa nhẹ'
            WHEN 63 THEN 'Mưa vừa'
            WHEN 65 THEN 'Mưa to'
            WHEN 71 THEN 'Tuyết rơi nhẹ'
            WHEN 73 THEN 'Tuyết rơi vừa'
            WHEN 75 THEN 'Tuyết rơi dày'
            WHEN 80 THEN 'Mưa rào nhẹ'
            WHEN 81 THEN 'Mưa rào vừa'
            WHEN 82 THEN 'Mưa rào rất to'
            WHEN 95 THEN 'Dông, có sấm sét'
            WHEN 96 THEN 'Dông kèm mưa đá nhỏ'
            WHEN 99 THEN 'Dông kèm mưa đá lớn'
            ELSE if(weathercode IS NULL, NULL, 'Không có dữ liệu') END AS weather_description
FROM daily_weather_ingest
