SELECT observation_id, "date", "hour", rainfall_hourly, pressure, pressure_max, pressure_min,
    solar_radiation, temperature, dew_point, temperature_max, temperature_min, dew_point_max,
    dew_point_min, humidity, humidity_max, humidity_min, wind_direction, wind_gust, wind_speed,
    state, station_name, station_code, latitude, longitude, elevation_m, region, source_file
FROM typed
