-- Vehicle tracks counted so far at every frame.
WITH f AS (SELECT DISTINCT camera_id, session_id, frame_no FROM frames),
t AS (SELECT session_id, track_id, min(frame_no) AS ff FROM detections
      WHERE class_id IN (2, 3, 5, 7) AND track_id IS NOT NULL GROUP BY 1, 2),
e AS (SELECT session_id, ff, count(*) AS n FROM t GROUP BY 1, 2)
SELECT f.camera_id, f.session_id, f.frame_no,
       CAST(coalesce((SELECT sum(e.n) FROM e WHERE e.session_id = f.session_id AND e.ff <= f.frame_no), 0) AS BIGINT) AS running
FROM f
