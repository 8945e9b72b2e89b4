-- Same-hour-yesterday forecast 1 to 6 hours ahead, beside the actual density.
WITH h AS (
  SELECT camera_id, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2),
o AS (
  SELECT camera_id, hour_start AS origin, CAST(k AS INTEGER) AS horizon, hour_start + to_hours(CAST(k AS BIGINT)) AS target_hour
  FROM h, range(1, 7) t(k)
)
SELECT o.camera_id, o.origin, o.horizon, o.target_hour, p.density AS forecast, a.density AS actual
FROM o
LEFT JOIN h p ON p.camera_id = o.camera_id AND p.hour_start = o.target_hour - INTERVAL 24 HOUR
LEFT JOIN h a ON a.camera_id = o.camera_id AND a.hour_start = o.target_hour
WHERE p.density IS NOT NULL OR a.density IS NOT NULL
