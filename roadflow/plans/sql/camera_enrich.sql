-- Every log row with its camera's details.
SELECT l.*, c.name, c.url, c.lat, c.lon FROM traffic_logs l LEFT JOIN cameras c ON c.camera_id = l.camera_id
