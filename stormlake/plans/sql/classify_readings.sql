SELECT observation_id, source_file, temperature, humidity, wind_speed,
    temp_category, humidity_category, wind_level, alert_type, severity
FROM standardized
