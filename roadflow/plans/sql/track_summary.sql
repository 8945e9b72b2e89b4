-- Per tracked object: frames, boxes, dominant class, vehicle flag, seconds on screen.
WITH f AS (SELECT DISTINCT session_id, frame_no, ts FROM frames),
d AS (SELECT * FROM detections WHERE track_id IS NOT NULL),
m AS (
  SELECT * FROM (
    SELECT session_id, track_id, class_id, row_number() OVER (PARTITION BY session_id, track_id ORDER BY count(*) DESC, class_id) AS rn
    FROM d GROUP BY 1, 2, 3) WHERE rn = 1
), a AS (
  SELECT camera_id, session_id, track_id, min(frame_no) AS first_frame, max(frame_no) AS last_frame, count(*) AS boxes,
         bool_or(class_id IN (2, 3, 5, 7)) AS vehicle
  FROM d GROUP BY 1, 2, 3
)
SELECT a.camera_id, a.session_id, a.track_id, a.first_frame, a.last_frame, a.boxes, m.class_id, a.vehicle,
       (epoch_us(f1.ts) - epoch_us(f0.ts)) / 1e6 AS seconds
FROM a JOIN m ON m.session_id = a.session_id AND m.track_id = a.track_id
LEFT JOIN f f0 ON f0.session_id = a.session_id AND f0.frame_no = a.first_frame
LEFT JOIN f f1 ON f1.session_id = a.session_id AND f1.frame_no = a.last_frame
