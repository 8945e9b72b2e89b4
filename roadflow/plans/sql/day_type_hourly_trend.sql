-- Class sums by day type and hour of day over all history.
SELECT CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(sum(coalesce(car, 0)) AS BIGINT) AS car, CAST(sum(coalesce(motorcycle, 0)) AS BIGINT) AS motorcycle, CAST(sum(coalesce(bus, 0)) AS BIGINT) AS bus, CAST(sum(coalesce(truck, 0)) AS BIGINT) AS truck, CAST(sum(coalesce(person, 0)) AS BIGINT) AS person
FROM traffic_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2
