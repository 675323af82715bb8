SELECT c.observation_id, c.source_file, c.station_code, c."date", c."hour",
    l.location_key, d.date_time_key
FROM cleaned AS c
LEFT JOIN dim_location AS l ON c.station_code = l.station_code AND c.state = l.state
    AND c.region = l.region AND c.latitude = l.latitude AND c.longitude = l.longitude
LEFT JOIN dim_date_time AS d ON c."date" = d."date" AND c."hour" = d."hour"
