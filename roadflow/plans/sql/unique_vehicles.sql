-- Distinct vehicle tracks per camera session.
SELECT camera_id, session_id, count(DISTINCT CASE WHEN class_id IN (2, 3, 5, 7) THEN track_id END) AS vehicles
FROM detections GROUP BY 1, 2
