-- Per camera and date: flow from counter increments, busiest hour, restarts.
WITH d AS (
  SELECT *,
         CAST(CASE WHEN total IS NULL THEN NULL WHEN prev IS NULL OR total < prev THEN total ELSE total - prev END AS INTEGER) AS new_vehicles,
         coalesce(total < prev, false) AS restart
  FROM (
    SELECT *, last_value(total IGNORE NULLS) OVER (
             PARTITION BY camera_id ORDER BY timestamp, id NULLS LAST, total
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL)),
hf AS (
  SELECT camera_id, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hr,
         CAST(sum(coalesce(new_vehicles, 0)) AS BIGINT) AS f, sum(CASE WHEN restart THEN 1 ELSE 0 END) AS r
  FROM d GROUP BY 1, 2, 3
), k AS (SELECT *, row_number() OVER (PARTITION BY camera_id, date ORDER BY f DESC, hr) AS rn FROM hf)
SELECT camera_id, date, CAST(sum(f) AS BIGINT) AS flow, CAST(max(CASE WHEN rn = 1 THEN hr END) AS INTEGER) AS peak_hour,
       CAST(max(CASE WHEN rn = 1 THEN f END) AS BIGINT) AS peak_flow, CAST(sum(r) AS BIGINT) AS restarts
FROM k GROUP BY 1, 2
