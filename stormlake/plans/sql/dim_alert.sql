SELECT * FROM dim_alert
