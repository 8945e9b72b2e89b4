-- Vehicle boxes with integer corners.
SELECT camera_id, session_id, frame_no, det_no, class_id, list_transform(bbox, lambda x: CAST(trunc(x) AS INTEGER)) AS bbox
FROM detections WHERE class_id IN (2, 3, 5, 7)
