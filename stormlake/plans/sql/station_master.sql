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
)
SELECT r.station_code, r.region, r.state, r.station_name, r.latitude, r.longitude, r.elevation_m,
    count(*) AS readings,
    count(*) FILTER (d.state IS NULL OR d.latitude IS NULL OR d.longitude IS NULL) AS unplaced_readings,
    count(*) FILTER ((d.state IS NULL OR d.latitude IS NULL OR d.longitude IS NULL)
        AND coalesce(d.state, r.state) IS NOT NULL AND coalesce(d.latitude, r.latitude) IS NOT NULL
        AND coalesce(d.longitude, r.longitude) IS NOT NULL) AS recoverable_readings
FROM described AS d JOIN record AS r ON d.station_code = r.station_code
GROUP BY ALL
