-- The registry as stored.
SELECT camera_id, name, url, lat, lon FROM cameras
