-- Tracked traffic-class boxes in every frame.
WITH f AS (SELECT DISTINCT camera_id, session_id, frame_no FROM frames),
c AS (SELECT session_id, frame_no, count(*) AS n FROM detections WHERE class_id IN (0, 2, 3, 5, 7) AND track_id IS NOT NULL GROUP BY 1, 2)
SELECT f.camera_id, f.session_id, f.frame_no, CAST(coalesce(c.n, 0) AS INTEGER) AS active
FROM f LEFT JOIN c ON c.session_id = f.session_id AND c.frame_no = f.frame_no
