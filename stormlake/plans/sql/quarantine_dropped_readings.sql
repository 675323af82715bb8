SELECT * FROM (
SELECT DISTINCT observation_id, "date", "hour", rainfall_hourly, pressure, pressure_max, pressure_min,
    solar_radiation, temperature, dew_point, temperature_max, temperature_min, dew_point_max,
    dew_point_min, humidity, humidity_max, humidity_min, wind_direction, wind_gust, wind_speed,
    state, station_name, station_code, latitude, longitude, elevation_m, region, source_file,
    temp_category, humidity_category, wind_level, alert_type, severity,
    list_filter([
        CASE WHEN "date" IS NULL THEN 'date' END,
        CASE WHEN "hour" IS NULL THEN 'hour' END,
        CASE WHEN humidity IS NULL OR humidity < 0 OR humidity > 100 THEN 'humidity' END,
        CASE WHEN pressure < 0 THEN 'pressure' END,
        CASE WHEN rainfall_hourly < 0 THEN 'rainfall_hourly' END,
        CASE WHEN solar_radiation < 0 THEN 'solar_radiation' END,
        CASE WHEN station_code IS NULL THEN 'station_code' END,
        CASE WHEN temperature IS NULL OR temperature < -20 OR temperature > 60 THEN 'temperature' END,
        CASE WHEN wind_speed < 0 THEN 'wind_speed' END
    ], lambda fault: fault IS NOT NULL) AS faulty_columns
FROM standardized
)
WHERE len(faulty_columns) > 0
