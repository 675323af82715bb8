SELECT h.date_time_key, h.region, h.state, h.avg_temp, h.min_temp, h.max_temp,
    h.total_rainfall, h.wind_speed, h.max_gust, CAST(m.direction AS VARCHAR) AS dominant_direction
FROM hourly_rounded AS h
LEFT JOIN (
    SELECT date_time_key, region, state,
        first(wind_direction ORDER BY n DESC, wind_direction) AS direction
    FROM (SELECT date_time_key, region, state, wind_direction, count(*) AS n
          FROM wide WHERE wind_direction IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
) AS m ON h.date_time_key IS NOT DISTINCT FROM m.date_time_key
    AND h.region IS NOT DISTINCT FROM m.region AND h.state IS NOT DISTINCT FROM m.state
