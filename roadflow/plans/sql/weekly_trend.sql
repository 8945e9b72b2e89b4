-- Density and flow per camera and week, with change from the week before.
WITH d AS (
  SELECT *,
         CAST(CASE WHEN total IS NULL THEN NULL WHEN prev IS NULL OR total < prev THEN total ELSE total - prev END AS INTEGER) AS new_vehicles,
         coalesce(total < prev, false) AS restart
  FROM (
    SELECT *, last_value(total IGNORE NULLS) OVER (
             PARTITION BY camera_id ORDER BY timestamp, id NULLS LAST, total
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL)),
w AS (
  SELECT camera_id, CAST(date_trunc('week', timestamp) AS TIMESTAMP) AS week_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density,
         CAST(sum(coalesce(new_vehicles, 0)) AS BIGINT) AS flow
  FROM d GROUP BY 1, 2
)
SELECT a.camera_id, a.week_start, a.density, a.flow,
       CASE WHEN b.density <> 0 THEN a.density / b.density - 1 END AS density_change,
       CASE WHEN b.flow <> 0 THEN CAST(a.flow AS DOUBLE) / b.flow - 1 END AS flow_change
FROM w a LEFT JOIN w b ON b.camera_id = a.camera_id AND b.week_start = a.week_start - INTERVAL 7 DAY
