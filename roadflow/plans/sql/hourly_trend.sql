-- Class sums by hour of day for the as_of day.
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, CAST(sum(coalesce(car, 0)) AS BIGINT) AS car, CAST(sum(coalesce(motorcycle, 0)) AS BIGINT) AS motorcycle, CAST(sum(coalesce(bus, 0)) AS BIGINT) AS bus, CAST(sum(coalesce(truck, 0)) AS BIGINT) AS truck, CAST(sum(coalesce(person, 0)) AS BIGINT) AS person
FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00' GROUP BY 1
