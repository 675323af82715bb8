SELECT DISTINCT observation_id, "date", "hour", rainfall_hourly, pressure, pressure_max, pressure_min,
    solar_radiation, temperature, dew_point, temperature_max, temperature_min, dew_point_max,
    dew_point_min, humidity, humidity_max, humidity_min, wind_direction, wind_gust, wind_speed,
    state, station_name, station_code, latitude, longitude, elevation_m, region, source_file,
    CASE WHEN temperature < 10 THEN 'cold' WHEN temperature < 25 THEN 'normal'
         ELSE 'hot' END AS temp_category,
    CASE WHEN humidity < 40 THEN 'dry' WHEN humidity < 70 THEN 'normal'
         ELSE 'humid' END AS humidity_category,
    CASE WHEN wind_speed < 3 THEN 'low' WHEN wind_speed < 8 THEN 'medium'
         ELSE 'high' END AS wind_level,
    CASE WHEN temperature > 40 THEN 'heatwave' WHEN humidity > 90 THEN 'storm_risk'
         WHEN wind_speed > 15 THEN 'windstorm' ELSE 'normal' END AS alert_type,
    CASE WHEN temperature > 40 OR humidity > 90 THEN 'high'
         WHEN wind_speed > 15 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT observation_id, "date", "hour",
    CASE WHEN rainfall_hourly = -9999 THEN NULL ELSE rainfall_hourly END AS rainfall_hourly,
    CASE WHEN pressure = -9999 THEN NULL ELSE pressure END AS pressure,
    CASE WHEN pressure_max = -9999 THEN NULL ELSE pressure_max END AS pressure_max,
    CASE WHEN pressure_min = -9999 THEN NULL ELSE pressure_min END AS pressure_min,
    CASE WHEN solar_radiation = -9999 THEN NULL ELSE solar_radiation END AS solar_radiation,
    CASE WHEN temperature = -9999 THEN NULL ELSE temperature END AS temperature,
    CASE WHEN dew_point = -9999 THEN NULL ELSE dew_point END AS dew_point,
    CASE WHEN temperature_max = -9999 THEN NULL ELSE temperature_max END AS temperature_max,
    CASE WHEN temperature_min = -9999 THEN NULL ELSE temperature_min END AS temperature_min,
    CASE WHEN dew_point_max = -9999 THEN NULL ELSE dew_point_max END AS dew_point_max,
    CASE WHEN dew_point_min = -9999 THEN NULL ELSE dew_point_min END AS dew_point_min,
    CASE WHEN humidity = -9999 THEN NULL ELSE humidity END AS humidity,
    CASE WHEN humidity_max = -9999 THEN NULL ELSE humidity_max END AS humidity_max,
    CASE WHEN humidity_min = -9999 THEN NULL ELSE humidity_min END AS humidity_min,
    CASE WHEN wind_direction = -9999 THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN wind_gust = -9999 THEN NULL ELSE wind_gust END AS wind_gust,
    CASE WHEN wind_speed = -9999 THEN NULL ELSE wind_speed END AS wind_speed,
    state, station_name, station_code, latitude, longitude, elevation_m, region, source_file
    FROM standardized)
WHERE ("date" IS NOT NULL AND "hour" IS NOT NULL AND station_code IS NOT NULL) AND ((rainfall_hourly IS NULL OR rainfall_hourly >= 0)
  AND (pressure IS NULL OR pressure >= 0)
  AND (solar_radiation IS NULL OR solar_radiation >= 0)
  AND (humidity IS NULL OR humidity >= 0)
  AND (wind_speed IS NULL OR wind_speed >= 0)) AND (temperature BETWEEN -20 AND 60 AND humidity BETWEEN 0 AND 100)
