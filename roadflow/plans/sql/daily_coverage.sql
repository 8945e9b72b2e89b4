-- Rows, first and last snapshot, and active 30-minute slots per camera and date.
SELECT camera_id, CAST(timestamp AS DATE) AS date, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT time_bucket(INTERVAL 30 MINUTE, timestamp)) AS active_slots,
       count(DISTINCT time_bucket(INTERVAL 30 MINUTE, timestamp)) / 48.0 AS coverage
FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2
