-- Rows received, longest silence and mean fps per camera and 30-minute slot.
WITH b AS (
  SELECT camera_id, timestamp, fps, time_bucket(INTERVAL 30 MINUTE, timestamp) AS slot_start
  FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL
), gp AS (
  SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY camera_id, slot_start ORDER BY timestamp)) AS gap_us FROM b
), s AS (
  SELECT camera_id, slot_start, count(*) AS received, max(gap_us) AS inner_us, min(timestamp) AS f, max(timestamp) AS l, avg(fps) AS mean_fps
  FROM gp GROUP BY 1, 2
), s2 AS (
  SELECT *, greatest(coalesce(inner_us, 0), epoch_us(f) - epoch_us(slot_start),
                     epoch_us(slot_start + INTERVAL 30 MINUTE) - epoch_us(l)) / 1e6 AS max_gap_s
  FROM s
), g AS (
  SELECT camera_id, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 30 MINUTE)) AS slot_start FROM s GROUP BY 1
)
SELECT g.camera_id, g.slot_start, CAST(coalesce(s2.received, 0) AS BIGINT) AS received, 180 AS expected,
       coalesce(s2.received, 0) / 180.0 AS ratio, coalesce(s2.max_gap_s, 1800.0) AS max_gap_s, s2.mean_fps
FROM g LEFT JOIN s2 ON s2.camera_id = g.camera_id AND s2.slot_start = g.slot_start
