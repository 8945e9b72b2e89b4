-- Rows from Monday of the as_of week onward.
SELECT * FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-24 00:00:00'
