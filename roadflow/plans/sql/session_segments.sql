-- Logger runs: split at counter drops and silences over 10 minutes.
WITH d AS (
  SELECT DISTINCT timestamp, camera_id, car, motorcycle, bus, truck, person, total, fps FROM traffic_logs
  WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL AND total IS NOT NULL
), o AS (
  SELECT *, lag(timestamp) OVER w AS pts, lag(total) OVER w AS ptot
  FROM d WINDOW w AS (PARTITION BY camera_id ORDER BY timestamp, total)
), s AS (
  SELECT *, CASE WHEN pts IS NULL OR total < ptot OR epoch_us(timestamp) - epoch_us(pts) > 600000000 THEN 1 ELSE 0 END AS st FROM o
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY camera_id ORDER BY timestamp, total ROWS UNBOUNDED PRECEDING) AS run_no FROM s
)
SELECT camera_id, CAST(run_no AS INTEGER) AS run_no, min(timestamp) AS run_start, max(timestamp) AS run_end,
       count(*) AS rows, first(total ORDER BY timestamp, total) AS first_total,
       first(total ORDER BY timestamp DESC, total DESC) AS last_total
FROM r GROUP BY 1, 2
