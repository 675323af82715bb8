SELECT lower(a.region) AS region, CAST(year(f.arrived_at) AS INTEGER) AS arrival_year,
    count(*) AS lines,
    count(*) FILTER (WHERE CAST(f.arrived_at AS DATE) - a.parsed_date > 7) AS late_lines,
    avg(CAST(f.arrived_at AS DATE) - a.parsed_date) AS mean_delay_days,
    CAST(max(CAST(f.arrived_at AS DATE) - a.parsed_date) AS INTEGER) AS max_delay_days
FROM parsed AS a JOIN feed_files AS f ON a.file_id = f.file_id
WHERE a.is_valid
GROUP BY lower(a.region), year(f.arrived_at)
