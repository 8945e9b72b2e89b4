-- The newest log row.
SELECT * FROM traffic_logs WHERE timestamp IS NOT NULL
ORDER BY timestamp DESC, id DESC NULLS LAST, total DESC NULLS LAST, camera_id DESC NULLS LAST LIMIT 1
