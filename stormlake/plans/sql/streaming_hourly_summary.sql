SELECT date_time_key, region, state, avg_temp, min_temp, max_temp,
    total_rainfall, wind_speed, max_gust,
    CAST(round(first_direction, 2) AS VARCHAR) AS dominant_direction
FROM hourly_rounded
