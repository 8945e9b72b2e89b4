-- Rows dated on the as_of day.
SELECT * FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00'
