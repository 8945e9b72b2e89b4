-- Row count and first and last snapshot time.
SELECT count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM traffic_logs
