SELECT fact_key, observation_id, date_time_key, location_key, condition_key, alert_key,
    source_file, rainfall_hourly, pressure, pressure_max, pressure_min, solar_radiation,
    temperature, temperature_max, temperature_min, dew_point, dew_point_max, dew_point_min,
    humidity, humidity_max, humidity_min, wind_direction, wind_speed, wind_gust
FROM fact_hourly_observation
ORDER BY date_time_key, location_key NULLS FIRST, fact_key, source_file NULLS FIRST,
    observation_id NULLS FIRST
LIMIT 3
