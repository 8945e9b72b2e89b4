-- Boxes of the traffic classes.
SELECT * FROM detections WHERE class_id IN (0, 2, 3, 5, 7)
