SELECT 'weather_feed' AS table_name, count(*) AS row_count FROM weather_feed
UNION ALL SELECT 'feed_files', count(*) FROM feed_files
UNION ALL SELECT 'bronze_readings', count(*) FROM bronze_readings
