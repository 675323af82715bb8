SELECT station_code, "date", "hour", count(*) AS "rows",
    count(DISTINCT source_file) AS files, count(DISTINCT observation_id) AS observations
FROM cleaned
GROUP BY station_code, "date", "hour"
HAVING count(*) > 1
