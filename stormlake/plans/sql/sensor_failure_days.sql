SELECT station_code, "date", 'rainfall_hourly' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE rainfall_hourly = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'pressure' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE pressure = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'pressure_max' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE pressure_max = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'pressure_min' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE pressure_min = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'solar_radiation' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE solar_radiation = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'temperature' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE temperature = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'dew_point' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE dew_point = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'temperature_max' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE temperature_max = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'temperature_min' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE temperature_min = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'dew_point_max' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE dew_point_max = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'dew_point_min' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE dew_point_min = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'humidity' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE humidity = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'humidity_max' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE humidity_max = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'humidity_min' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE humidity_min = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'wind_direction' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE wind_direction = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'wind_gust' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE wind_gust = -9999) = count(*)
UNION ALL
SELECT station_code, "date", 'wind_speed' AS measure, count(*) AS readings
FROM standardized
GROUP BY station_code, "date"
HAVING count(*) FILTER (WHERE wind_speed = -9999) = count(*)
