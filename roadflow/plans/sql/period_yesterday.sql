-- Rows dated on the day before as_of.
SELECT * FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND timestamp < TIMESTAMP '2025-03-26 00:00:00'
