SELECT observation_id, "date", "hour", rainfall_hourly, pressure, pressure_max, pressure_min,
    solar_radiation, temperature, dew_point, temperature_max, temperature_min, dew_point_max,
    dew_point_min, humidity, humidity_max, humidity_min, wind_direction, wind_gust, wind_speed,
    state, station_name, station_code, latitude, longitude, elevation_m, region, min(source_file) AS source_file,
    temp_category, humidity_category, wind_level, alert_type, severity
FROM standardized
WHERE ("date" IS NOT NULL AND "hour" IS NOT NULL AND station_code IS NOT NULL) AND ((rainfall_hourly IS NULL OR rainfall_hourly >= 0)
  AND (pressure IS NULL OR pressure >= 0)
  AND (solar_radiation IS NULL OR solar_radiation >= 0)
  AND (humidity IS NULL OR humidity >= 0)
  AND (wind_speed IS NULL OR wind_speed >= 0)) AND (temperature BETWEEN -20 AND 60 AND humidity BETWEEN 0 AND 100)
GROUP BY ALL
