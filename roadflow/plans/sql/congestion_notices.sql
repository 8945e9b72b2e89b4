-- Unbroken series of five-minute windows with at least 30 vehicles per row on average.
WITH w AS (
  SELECT camera_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS s,
         avg(coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0)) AS density
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2 HAVING density >= 30
), g AS (
  SELECT *, s - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY camera_id ORDER BY s) AS grp FROM w
), n AS (
  SELECT camera_id, min(s) AS spell_start, max(s) + INTERVAL 5 MINUTE AS spell_end, max(density) AS peak_density FROM g GROUP BY camera_id, grp
)
SELECT n.*, c.name, c.lat, c.lon FROM n LEFT JOIN cameras c USING (camera_id)
