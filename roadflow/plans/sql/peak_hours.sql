-- The three densest hours per camera and date.
WITH h AS (
  SELECT camera_id, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2)
SELECT camera_id, CAST(hour_start AS DATE) AS date, CAST(rn AS INTEGER) AS rank, hour_start, density
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, CAST(hour_start AS DATE) ORDER BY density DESC, hour_start) AS rn FROM h)
WHERE rn <= 3
