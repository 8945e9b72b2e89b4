-- Latest hourly density and level per camera with name and coordinates.
WITH h AS (
  SELECT camera_id, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY hour_start DESC) AS rn FROM h) WHERE rn = 1)
SELECT l.camera_id, l.hour_start, l.density,
       CASE WHEN l.density < 30 THEN 'low' WHEN l.density < 60 THEN 'medium' ELSE 'high' END AS level,
       c.name, c.lat, c.lon
FROM l LEFT JOIN cameras c ON c.camera_id = l.camera_id
