-- Weekday rows (null time included) with day and night-flag columns.
SELECT *, dayname(timestamp) AS day_name, CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, coalesce(isodow(timestamp) = 5 AND hour(timestamp) >= 18, false) AS is_friday_night, coalesce(isodow(timestamp) = 6 AND hour(timestamp) >= 18, false) AS is_saturday_night
FROM traffic_logs WHERE timestamp IS NULL OR isodow(timestamp) <= 5
