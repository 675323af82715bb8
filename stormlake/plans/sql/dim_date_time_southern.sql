SELECT date_time_key, "date", "hour", "day", "month", "year",
    CASE WHEN "month" IN (12, 1, 2) THEN 'Summer' WHEN "month" IN (3, 4, 5) THEN 'Autumn'
         WHEN "month" IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season
FROM dim_date_time
