SELECT * FROM dim_date_time
