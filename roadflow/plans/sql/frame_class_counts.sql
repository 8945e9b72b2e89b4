-- Boxes per class in every frame.
WITH f AS (SELECT DISTINCT camera_id, session_id, frame_no FROM frames),
c AS (SELECT session_id, frame_no, count(*) FILTER (WHERE class_id = 0) AS person, count(*) FILTER (WHERE class_id = 2) AS car, count(*) FILTER (WHERE class_id = 3) AS motorcycle, count(*) FILTER (WHERE class_id = 5) AS bus, count(*) FILTER (WHERE class_id = 7) AS truck, count(*) FILTER (WHERE class_id NOT IN (0, 2, 3, 5, 7)) AS others FROM detections GROUP BY 1, 2)
SELECT f.camera_id, f.session_id, f.frame_no,
       CAST(coalesce(person, 0) AS INTEGER) AS person, CAST(coalesce(car, 0) AS INTEGER) AS car,
       CAST(coalesce(motorcycle, 0) AS INTEGER) AS motorcycle, CAST(coalesce(bus, 0) AS INTEGER) AS bus,
       CAST(coalesce(truck, 0) AS INTEGER) AS truck, CAST(coalesce(others, 0) AS INTEGER) AS others
FROM f LEFT JOIN c ON c.session_id = f.session_id AND c.frame_no = f.frame_no
