-- Snapshot rows per session and aligned 10-second window, from the window's last frame.
-- fps here is the rate over the window's frames with a positive gap, one decimal, 0 when none.
WITH f AS (SELECT DISTINCT camera_id, session_id, frame_no, ts FROM frames),
g AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id ORDER BY frame_no))) / 1e6 AS gap,
         time_bucket(INTERVAL 10 SECOND, ts) AS ws
  FROM f
), c AS (SELECT session_id, frame_no, count(*) FILTER (WHERE class_id = 0) AS person, count(*) FILTER (WHERE class_id = 2) AS car, count(*) FILTER (WHERE class_id = 3) AS motorcycle, count(*) FILTER (WHERE class_id = 5) AS bus, count(*) FILTER (WHERE class_id = 7) AS truck FROM detections GROUP BY 1, 2),
t AS (SELECT session_id, track_id, min(frame_no) AS ff FROM detections
      WHERE class_id IN (2, 3, 5, 7) AND track_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT session_id, ff, count(*) AS n FROM t GROUP BY 1, 2),
w AS (
  SELECT session_id, ws, max(frame_no) AS lf, count(*) FILTER (WHERE gap > 0) AS n, sum(gap) FILTER (WHERE gap > 0) AS s
  FROM g GROUP BY 1, 2
)
SELECT w.session_id, w.ws AS window_start, g.ts AS timestamp, g.camera_id,
       CAST(coalesce(c.car, 0) AS INTEGER) AS car, CAST(coalesce(c.motorcycle, 0) AS INTEGER) AS motorcycle,
       CAST(coalesce(c.bus, 0) AS INTEGER) AS bus, CAST(coalesce(c.truck, 0) AS INTEGER) AS truck,
       CAST(coalesce(c.person, 0) AS INTEGER) AS person,
       CAST(coalesce((SELECT sum(e.n) FROM e WHERE e.session_id = w.session_id AND e.ff <= w.lf), 0) AS INTEGER) AS total,
       coalesce(round_even(w.n / w.s * 10, 0) / 10, 0.0) AS fps
FROM w JOIN g ON g.session_id = w.session_id AND g.frame_no = w.lf
LEFT JOIN c ON c.session_id = w.session_id AND c.frame_no = w.lf
