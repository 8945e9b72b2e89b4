-- Period summary over weekday rows per camera (null time counts as weekday).
WITH d AS (
  SELECT * FROM traffic_logs
  WHERE camera_id IS NOT NULL AND (timestamp IS NULL OR isodow(timestamp) <= 5)
), h AS (
  SELECT camera_id, CAST(hour(timestamp) AS INTEGER) AS hr, CAST(coalesce(sum(total), 0) AS BIGINT) AS s
  FROM d WHERE timestamp IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY s DESC, hr) AS rn FROM h) WHERE rn = 1
), a AS (
  SELECT camera_id, CAST(coalesce(sum(total), 0) AS BIGINT) AS total_vehicles,
         round_even(avg(total) * 10, 0) / 10 AS avg_per_row, count(*) AS row_count
  FROM d GROUP BY 1
)
SELECT a.camera_id, a.total_vehicles, a.avg_per_row, p.hr AS peak_hour, p.s AS peak_count, a.row_count
FROM a LEFT JOIN p USING (camera_id)
