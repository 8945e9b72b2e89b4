-- Gap-free hourly density per camera with lags and a trailing mean.
WITH h AS (
  SELECT camera_id, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT camera_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM h GROUP BY camera_id
), j AS (SELECT g.camera_id, g.hour_start, h.density FROM g LEFT JOIN h ON h.camera_id = g.camera_id AND h.hour_start = g.hour_start)
SELECT camera_id, hour_start, density,
       lag(density, 1) OVER (PARTITION BY camera_id ORDER BY hour_start) AS lag_1,
       lag(density, 2) OVER (PARTITION BY camera_id ORDER BY hour_start) AS lag_2,
       lag(density, 3) OVER (PARTITION BY camera_id ORDER BY hour_start) AS lag_3,
       lag(density, 24) OVER (PARTITION BY camera_id ORDER BY hour_start) AS lag_24,
       avg(density) OVER (PARTITION BY camera_id ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24,
       CAST(hour(hour_start) AS INTEGER) AS hour,
       CASE WHEN isodow(hour_start) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM j
