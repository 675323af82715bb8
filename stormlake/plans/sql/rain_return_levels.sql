, rain_hours AS (
    SELECT station_code, "date", "hour"[1:2] AS h, max(rainfall_hourly) AS rain FROM cleaned
    WHERE isfinite(rainfall_hourly) AND regexp_full_match("hour", '([01][0-9]|2[0-3])(:00|00 UTC)')
    GROUP BY ALL
),
days AS (
    SELECT station_code, "date", sum(rain) AS rain FROM rain_hours GROUP BY ALL
),
maxima AS (
    SELECT station_code, year("date") AS y, max(rain) AS rain FROM days GROUP BY ALL
),
fits AS (
    SELECT station_code, count(*) AS years, max(rain) AS top, stddev_samp(rain) * sqrt(6) / pi() AS b, avg(rain) AS mean
    FROM maxima GROUP BY station_code HAVING count(*) > 1
)
SELECT station_code, CAST(years AS INTEGER) AS years, top AS max_daily_rain,
    mean - 0.5772156649 * b - b * ln(-ln(1 - 1 / 10)) AS rain_10y,
    mean - 0.5772156649 * b - b * ln(-ln(1 - 1 / 50)) AS rain_50y,
    mean - 0.5772156649 * b - b * ln(-ln(1 - 1 / 100)) AS rain_100y
FROM fits
