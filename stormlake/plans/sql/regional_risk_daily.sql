SELECT "day", "month", "year", region, state, alert_type,
    CAST(count(alert_type) AS INTEGER) AS cumulative_alert_duration,
    CAST(count(alert_type) * max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2
        WHEN 'high' THEN 3 ELSE 0 END) AS DOUBLE) AS risk_index_score
FROM wide
GROUP BY "day", "month", "year", region, state, alert_type
