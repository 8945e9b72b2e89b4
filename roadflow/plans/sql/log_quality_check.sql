-- Each log row's first failed validation rule, and whether its camera is registered.
SELECT l.id, l.timestamp, l.camera_id, r.reason IS NULL AS valid, r.reason, c.camera_id IS NOT NULL AS registered
FROM traffic_logs l
CROSS JOIN LATERAL (SELECT CASE
    WHEN l.timestamp IS NULL THEN 'null_timestamp'
    WHEN l.camera_id IS NULL OR l.camera_id = '0' OR trim(l.camera_id) = '' THEN 'missing_camera'
    WHEN l.car IS NULL OR l.motorcycle IS NULL OR l.bus IS NULL OR l.truck IS NULL OR l.person IS NULL OR l.total IS NULL THEN 'null_measure'
    WHEN l.car < 0 OR l.motorcycle < 0 OR l.bus < 0 OR l.truck < 0 OR l.person < 0 OR l.total < 0 THEN 'negative_measure'
    WHEN l.fps IS NULL OR l.fps < 0 THEN 'bad_fps' END AS reason) r
LEFT JOIN cameras c ON c.camera_id = l.camera_id
