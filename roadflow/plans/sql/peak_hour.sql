-- Per camera, the hour of day with the largest sum of total over all history.
WITH h AS (
  SELECT camera_id, CAST(hour(timestamp) AS INTEGER) AS hr, CAST(sum(coalesce(total, 0)) AS BIGINT) AS s
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2
)
SELECT camera_id, hr AS peak_hour, s AS peak_count
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY s DESC, hr) AS rn FROM h) WHERE rn = 1
