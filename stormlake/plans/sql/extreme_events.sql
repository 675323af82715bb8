SELECT date_time_key, region, state, event_type, duration, severity
FROM events
