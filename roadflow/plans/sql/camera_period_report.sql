-- The period summary for every period and camera, with camera names.
WITH b AS (SELECT * FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL),
p AS (
  SELECT 'today' AS period, * FROM b WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00'
  UNION ALL SELECT 'yesterday', * FROM b WHERE timestamp >= TIMESTAMP '2025-03-25 00:00:00' AND timestamp < TIMESTAMP '2025-03-26 00:00:00'
  UNION ALL SELECT 'this_week', * FROM b WHERE timestamp >= TIMESTAMP '2025-03-24 00:00:00'
  UNION ALL SELECT 'weekend', * FROM b WHERE isodow(timestamp) >= 6
  UNION ALL SELECT 'weekday', * FROM b WHERE isodow(timestamp) <= 5
), h AS (
  SELECT period, camera_id, CAST(hour(timestamp) AS INTEGER) AS hr, CAST(coalesce(sum(total), 0) AS BIGINT) AS s
  FROM p GROUP BY 1, 2, 3
), k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period, camera_id ORDER BY s DESC, hr) AS rn FROM h) WHERE rn = 1
), a AS (
  SELECT period, camera_id, CAST(coalesce(sum(total), 0) AS BIGINT) AS total_vehicles,
         round_even(avg(total) * 10, 0) / 10 AS avg_per_row, count(*) AS row_count
  FROM p GROUP BY 1, 2
)
SELECT a.period, a.camera_id, c.name, a.total_vehicles, a.avg_per_row, k.hr AS peak_hour, k.s AS peak_count, a.row_count
FROM a JOIN k ON k.period = a.period AND k.camera_id = a.camera_id
LEFT JOIN cameras c ON c.camera_id = a.camera_id
