, described AS (
    SELECT * FROM cleaned WHERE station_code <> ''
),
texts AS (
    SELECT station_code, 'region' AS col, region AS v FROM described
    UNION ALL SELECT station_code, 'state', state FROM described
    UNION ALL SELECT station_code, 'station_name', station_name FROM described
),
numbers AS (
    SELECT station_code, 'latitude' AS col, latitude + 0.0 AS v FROM described
    UNION ALL SELECT station_code, 'longitude', longitude + 0.0 FROM described
    UNION ALL SELECT station_code, 'elevation_m', elevation_m + 0.0 FROM described
),
best_text AS (
    SELECT station_code, col, v FROM texts WHERE v <> '' GROUP BY station_code, col, v
    QUALIFY row_number() OVER (PARTITION BY station_code, col ORDER BY count(*) DESC, v) = 1
),
best_number AS (
    SELECT station_code, col, v FROM numbers WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY station_code, col, v
    QUALIFY row_number() OVER (PARTITION BY station_code, col ORDER BY count(*) DESC, v) = 1
),
record AS (
    SELECT s.station_code,
        (SELECT v FROM best_text AS b WHERE b.station_code = s.station_code AND col = 'region') AS region,
        (SELECT v FROM best_text AS b WHERE b.station_code = s.station_code AND col = 'state') AS state,
        (SELECT v FROM best_text AS b WHERE b.station_code = s.station_code AND col = 'station_name') AS station_name,
        (SELECT v FROM best_number AS b WHERE b.station_code = s.station_code AND col = 'latitude') AS latitude,
        (SELECT v FROM best_number AS b WHERE b.station_code = s.station_code AND col = 'longitude') AS longitude,
        (SELECT v FROM best_number AS b WHERE b.station_code = s.station_code AND col = 'elevation_m') AS elevation_m
    FROM (SELECT DISTINCT station_code FROM described) AS s
),
places AS (
    SELECT station_code, latitude, longitude FROM record
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
rain_hours AS (
    SELECT station_code, "date", "hour"[1:2] AS h, max(rainfall_hourly) AS rain FROM cleaned
    WHERE isfinite(rainfall_hourly) AND regexp_full_match("hour", '([01][0-9]|2[0-3])(:00|00 UTC)')
    GROUP BY ALL
),
days AS (
    SELECT station_code, "date", sum(rain) AS rain FROM rain_hours GROUP BY ALL
),
points AS (
    SELECT CAST(lat AS INTEGER) AS lat, CAST(lon AS INTEGER) AS lon FROM range(-89, 90) AS a(lat), range(-180, 180) AS b(lon)
),
reached AS (
    SELECT station_code, lat, lon, greatest(1, 6371 * acos(least(1, greatest(-1, sin(radians(latitude)) * sin(radians(lat))
        + cos(radians(latitude)) * cos(radians(lat)) * cos(radians(longitude - lon)))))) AS km
    FROM places, points
)
SELECT lat AS latitude, lon AS longitude, "date", CAST(count(*) AS INTEGER) AS stations,
    sum(rain / (km * km)) / sum(1 / (km * km)) AS rain
FROM days JOIN reached USING (station_code) WHERE km <= 300 GROUP BY ALL
