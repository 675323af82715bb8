, hours AS (
    SELECT DISTINCT station_code, CAST(date_trunc('month', "date") AS DATE) AS month_start,
        date_diff('day', DATE '1970-01-01', "date") * 24 + CAST("hour"[1:2] AS INTEGER) AS hour_no
    FROM cleaned
    WHERE regexp_full_match("hour", '([01][0-9]|2[0-3])(:00|00 UTC)')
),
spans AS (
    SELECT station_code, min(hour_no) AS first_at, max(hour_no) AS last_at,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM hours GROUP BY station_code
),
every_hour AS (
    SELECT station_code, month_start, unnest(generate_series(first_at, last_at)) AS hour_no FROM spans
)
SELECT e.station_code, CAST(year(e.month_start) AS INTEGER) AS year, CAST(month(e.month_start) AS INTEGER) AS month,
    CAST(count(*) AS INTEGER) AS span_hours, CAST(count(*) - count(h.hour_no) AS INTEGER) AS missing_hours
FROM every_hour AS e LEFT JOIN hours AS h ON h.station_code = e.station_code AND h.hour_no = e.hour_no
WHERE date_trunc('month', DATE '1970-01-01' + CAST(e.hour_no // 24 AS INTEGER)) = e.month_start
GROUP BY e.station_code, e.month_start
