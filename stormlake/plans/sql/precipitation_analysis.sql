SELECT date_time_key, region, state, total_rainfall, drought_index, flood_risk
FROM precipitation
