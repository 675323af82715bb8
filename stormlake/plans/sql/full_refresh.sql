SELECT 'silver' AS layer, table_name, row_count FROM (
SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_date_time', count(*) FROM dim_date_time
UNION ALL SELECT 'dim_weather_condition', count(*) FROM dim_weather_condition
UNION ALL SELECT 'dim_alert', count(*) FROM dim_alert
UNION ALL SELECT 'fact_hourly_observation', count(*) FROM fact_hourly_observation
)
UNION ALL
SELECT 'gold' AS layer, table_name, row_count FROM (
SELECT 'weather_aggregate' AS table_name, count(*) AS row_count FROM hourly
UNION ALL SELECT 'precipitation_analysis', count(*) FROM hourly
UNION ALL SELECT 'extreme_events', count(*) FROM events
UNION ALL SELECT 'monthly_climate_snapshot', count(*) FROM monthly
UNION ALL SELECT 'regional_risk_daily', count(*) FROM (SELECT DISTINCT "day", "month", "year", region, state, alert_type FROM wide)
UNION ALL SELECT 'extreme_event_yearly', count(*) FROM (SELECT DISTINCT "year", region, state FROM events)
UNION ALL SELECT 'weather_monthly', count(*) FROM hourly
)
