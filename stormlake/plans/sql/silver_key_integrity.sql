SELECT 'date_time_key' AS key_name,
    count(*) FILTER (WHERE f.date_time_key IS NULL) AS null_rows,
    count(*) FILTER (WHERE f.date_time_key IS NOT NULL AND d.n IS NULL) AS unresolved_rows,
    count(*) FILTER (WHERE d.n > 1) AS multi_rows
FROM fact_hourly_observation AS f
LEFT JOIN (SELECT date_time_key, count(*) AS n FROM dim_date_time GROUP BY 1) AS d
    ON f.date_time_key = d.date_time_key
UNION ALL
SELECT 'location_key', count(*) FILTER (WHERE f.location_key IS NULL),
    count(*) FILTER (WHERE f.location_key IS NOT NULL AND d.n IS NULL),
    count(*) FILTER (WHERE d.n > 1)
FROM fact_hourly_observation AS f
LEFT JOIN (SELECT location_key, count(*) AS n FROM dim_location GROUP BY 1) AS d
    ON f.location_key = d.location_key
UNION ALL
SELECT 'condition_key', count(*) FILTER (WHERE f.condition_key IS NULL),
    count(*) FILTER (WHERE f.condition_key IS NOT NULL AND d.n IS NULL),
    count(*) FILTER (WHERE d.n > 1)
FROM fact_hourly_observation AS f
LEFT JOIN (SELECT condition_key, count(*) AS n FROM dim_weather_condition GROUP BY 1) AS d
    ON f.condition_key = d.condition_key
UNION ALL
SELECT 'alert_key', count(*) FILTER (WHERE f.alert_key IS NULL),
    count(*) FILTER (WHERE f.alert_key IS NOT NULL AND d.n IS NULL),
    count(*) FILTER (WHERE d.n > 1)
FROM fact_hourly_observation AS f
LEFT JOIN (SELECT alert_key, count(*) AS n FROM dim_alert GROUP BY 1) AS d
    ON f.alert_key = d.alert_key
