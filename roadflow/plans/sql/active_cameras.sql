-- Registered cameras with a row in the 30 minutes before as_of.
WITH s AS (
  SELECT camera_id, max(timestamp) AS last_seen FROM traffic_logs
  WHERE timestamp <= TIMESTAMP '2025-03-26 12:00:00' GROUP BY 1
), r AS (
  SELECT c.camera_id, s.last_seen, coalesce(s.last_seen >= TIMESTAMP '2025-03-26 11:30:00', false) AS active
  FROM cameras c LEFT JOIN s ON s.camera_id = c.camera_id
)
SELECT *, CAST(sum(CASE WHEN active THEN 1 ELSE 0 END) OVER () AS BIGINT) AS active_count FROM r
