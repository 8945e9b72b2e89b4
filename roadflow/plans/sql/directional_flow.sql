-- Vehicles per camera and hour of their last box, by the halves of the picture they came from and went to.
WITH f AS (SELECT DISTINCT session_id, frame_no, ts, height FROM frames),
b AS (
  SELECT d.session_id, d.track_id, d.camera_id, f.ts, (d.bbox[2] + d.bbox[4]) / 2 < f.height / 2 AS upper,
         row_number() OVER (PARTITION BY d.session_id, d.track_id ORDER BY d.frame_no, d.det_no) AS first_no,
         row_number() OVER (PARTITION BY d.session_id, d.track_id ORDER BY d.frame_no DESC, d.det_no DESC) AS last_no
  FROM detections d JOIN f USING (session_id, frame_no)
  WHERE d.class_id IN (2, 3, 5, 7) AND d.track_id IS NOT NULL
)
SELECT z.camera_id, date_trunc('hour', z.ts) AS hour_start,
       count(*) FILTER (a.upper AND NOT z.upper) AS down,
       count(*) FILTER (z.upper AND NOT a.upper) AS up,
       count(*) FILTER (a.upper = z.upper) AS other
FROM b a JOIN b z USING (session_id, track_id) WHERE a.first_no = 1 AND z.last_no = 1
GROUP BY 1, 2
