SELECT * FROM dim_weather_condition
