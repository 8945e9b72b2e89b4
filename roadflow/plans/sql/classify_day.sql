-- Every log row with its English day name and day type.
SELECT *, dayname(timestamp) AS day_name, CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type FROM traffic_logs
