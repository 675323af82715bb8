SELECT location_key, min(region) AS region, min(state) AS state, alert_type,
    min(reading_time) AS start_time, max(reading_time) AS end_time,
    CAST(count(*) AS INTEGER) AS "hours"
FROM (
    SELECT *, hour_index - row_number() OVER (PARTITION BY location_key, alert_type
                                             ORDER BY hour_index) AS run
    FROM (
        SELECT location_key, alert_type, min(region) AS region, min(state) AS state,
            CAST("date" AS TIMESTAMP) + to_hours(CAST(substr("hour", 1, 2) AS INTEGER)) AS reading_time,
            (CAST("date" AS DATE) - DATE '1970-01-01') * 24 + CAST(substr("hour", 1, 2) AS INTEGER)
                AS hour_index
        FROM wide
        WHERE location_key IS NOT NULL AND alert_type IS NOT NULL AND alert_type <> 'normal'
          AND regexp_full_match("hour", '([01][0-9]|2[0-3])(:00|00 UTC)')
        GROUP BY location_key, alert_type, reading_time, hour_index
    )
)
GROUP BY location_key, alert_type, run
