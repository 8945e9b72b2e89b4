-- Camera-hours more than 3 standard deviations from comparable earlier hours.
WITH h AS (
  SELECT camera_id, CAST(date_trunc('hour', timestamp) AS TIMESTAMP) AS hour_start, avg((coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0))) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, avg(density) OVER w AS base_mean, stddev_samp(density) OVER w AS base_sd, count(density) OVER w AS refs
  FROM h WINDOW w AS (
    PARTITION BY camera_id, CASE WHEN isodow(hour_start) >= 6 THEN 1 ELSE 0 END, hour(hour_start)
    ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT camera_id, hour_start, density, base_mean, base_sd, refs, (density - base_mean) / base_sd AS z
FROM s WHERE refs >= 5 AND base_sd > 0 AND abs(density - base_mean) > 3 * base_sd
