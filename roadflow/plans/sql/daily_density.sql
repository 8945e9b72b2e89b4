-- Density, level, mean persons, flow and rows per camera and date.
WITH d AS (
  SELECT *,
         CAST(CASE WHEN total IS NULL THEN NULL WHEN prev IS NULL OR total < prev THEN total ELSE total - prev END AS INTEGER) AS new_vehicles,
         coalesce(total < prev, false) AS restart
  FROM (
    SELECT *, last_value(total IGNORE NULLS) OVER (
             PARTITION BY camera_id ORDER BY timestamp, id NULLS LAST, total
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL))
SELECT camera_id, CAST(timestamp AS DATE) AS date, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density, CASE WHEN avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) < 30 THEN 'low' WHEN avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) < 60 THEN 'medium' ELSE 'high' END AS level,
       avg(coalesce(person, 0)) AS mean_person, CAST(sum(coalesce(new_vehicles, 0)) AS BIGINT) AS flow, count(*) AS rows
FROM d GROUP BY 1, 2
