SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_date_time', count(*) FROM dim_date_time
UNION ALL SELECT 'dim_weather_condition', count(*) FROM dim_weather_condition
UNION ALL SELECT 'dim_alert', count(*) FROM dim_alert
UNION ALL SELECT 'fact_hourly_observation', count(*) FROM fact_hourly_observation
