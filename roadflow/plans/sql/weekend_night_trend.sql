-- Class sums by camera, Friday or Saturday night, and evening hour.
SELECT camera_id, CASE WHEN isodow(timestamp) = 5 THEN 'friday' ELSE 'saturday' END AS night,
       CAST(hour(timestamp) AS INTEGER) AS hour, CAST(sum(coalesce(car, 0)) AS BIGINT) AS car, CAST(sum(coalesce(motorcycle, 0)) AS BIGINT) AS motorcycle, CAST(sum(coalesce(bus, 0)) AS BIGINT) AS bus, CAST(sum(coalesce(truck, 0)) AS BIGINT) AS truck, CAST(sum(coalesce(person, 0)) AS BIGINT) AS person, count(*) AS rows
FROM traffic_logs
WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL AND isodow(timestamp) IN (5, 6) AND hour(timestamp) >= 18
GROUP BY 1, 2, 3
