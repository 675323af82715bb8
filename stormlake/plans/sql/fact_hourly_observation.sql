SELECT * FROM fact_hourly_observation
