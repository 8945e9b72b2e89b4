-- The three cameras with the largest true flow on each date, with their share of the day.
WITH d AS (
  SELECT *,
         CAST(CASE WHEN total IS NULL THEN NULL WHEN prev IS NULL OR total < prev THEN total ELSE total - prev END AS INTEGER) AS new_vehicles,
         coalesce(total < prev, false) AS restart
  FROM (
    SELECT *, last_value(total IGNORE NULLS) OVER (
             PARTITION BY camera_id ORDER BY timestamp, id NULLS LAST, total
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL)),
f AS (SELECT CAST(timestamp AS DATE) AS date, camera_id, CAST(sum(coalesce(new_vehicles, 0)) AS BIGINT) AS flow FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY flow DESC, camera_id) AS rn, sum(flow) OVER (PARTITION BY date) AS day_flow FROM f)
SELECT date, CAST(rn AS INTEGER) AS rank, camera_id, flow, CASE WHEN day_flow <> 0 THEN CAST(flow AS DOUBLE) / day_flow END AS share
FROM r WHERE rn <= 3
