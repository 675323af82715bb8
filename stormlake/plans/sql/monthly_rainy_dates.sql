SELECT m.region, m.state, m."month", m."year", m.avg_temp_monthly,
    m.total_rainfall_monthly, CAST(m.rainy_dates AS BIGINT) AS rainy_days_count,
    CAST(round(CAST(CAST(m.avg_temp_monthly - b.baseline_temp AS VARCHAR) AS DECIMAL(38,20)), 3)
         AS DOUBLE) AS temp_anomaly
FROM monthly_rounded AS m, baseline AS b
