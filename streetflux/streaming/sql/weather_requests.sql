SELECT latitude_lookup, longitude_lookup, weather_date FROM weather_retry_worklist
