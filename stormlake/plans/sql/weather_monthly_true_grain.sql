SELECT "month", "year", region, state,
    CASE WHEN rain_bad > 0 THEN rain_avg
         WHEN rain_n = 0 THEN NULL
         ELSE CAST(concat(CASE WHEN m_rain < 0 THEN '-' ELSE '' END,
              CAST(abs(m_rain) // 10000000000000000 AS VARCHAR), '.',
              lpad(CAST(abs(m_rain) % 10000000000000000 AS VARCHAR), 16, '0')) AS DOUBLE)
    END AS avg_rainfall,
    CAST(concat(CAST(m_drought // 10000000000000000 AS VARCHAR), '.',
         lpad(CAST(m_drought % 10000000000000000 AS VARCHAR), 16, '0')) AS DOUBLE) AS drought_level
FROM (
    SELECT *,
        CASE WHEN rain_n > 0 THEN sign(rain_s) * ((abs(rain_s) * 200000000000000 + rain_n)
             // (2 * rain_n)) END AS m_rain,
        (drought_s * 2000000000000000 + drought_n) // (2 * drought_n) AS m_drought
    FROM (
        SELECT "month", "year", region, state,
            count(total_rainfall) FILTER (WHERE NOT isfinite(total_rainfall)) AS rain_bad,
            avg(total_rainfall) AS rain_avg,
            sum(CAST(round(total_rainfall * 100) AS HUGEINT))
                FILTER (WHERE isfinite(total_rainfall)) AS rain_s,
            count(total_rainfall) FILTER (WHERE isfinite(total_rainfall)) AS rain_n,
            sum(CAST(round(drought_index * 10) AS HUGEINT)) AS drought_s,
            count(*) AS drought_n
        FROM precipitation
        GROUP BY "month", "year", region, state
    )
)
