-- Display labels such as 'car #12'.
SELECT camera_id, session_id, frame_no, det_no, class_id, track_id,
       CASE class_id WHEN 0 THEN 'person' WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' ELSE 'unknown' END
       || ' #' || coalesce(CAST(track_id AS VARCHAR), 'None') AS label
FROM detections WHERE class_id IN (0, 2, 3, 5, 7)
