SELECT "year", region, state, count(event_type) AS extreme_event_count,
    CAST(sum(duration) AS BIGINT) AS total_event_duration,
    CAST(round(CAST(CAST(avg(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2
        WHEN 'high' THEN 3 ELSE 0 END) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_severity
FROM events
GROUP BY "year", region, state
