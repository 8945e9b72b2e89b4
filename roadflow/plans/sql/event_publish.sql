-- The newest row of each camera, keyed by camera.
SELECT camera_id AS msg_key, timestamp, camera_id, car, motorcycle, bus, truck, person, total, fps
FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY timestamp DESC, id DESC NULLS LAST, total DESC NULLS LAST) AS rn
  FROM traffic_logs WHERE camera_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
