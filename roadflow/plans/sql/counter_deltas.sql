-- Vehicles newly counted per row from the cumulative counter.
WITH d AS (
  SELECT *,
         CAST(CASE WHEN total IS NULL THEN NULL WHEN prev IS NULL OR total < prev THEN total ELSE total - prev END AS INTEGER) AS new_vehicles,
         coalesce(total < prev, false) AS restart
  FROM (
    SELECT *, last_value(total IGNORE NULLS) OVER (
             PARTITION BY camera_id ORDER BY timestamp, id NULLS LAST, total
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL))
SELECT id, timestamp, camera_id, total, new_vehicles FROM d
