-- Distinct nine-column log records.
SELECT DISTINCT timestamp, camera_id, car, motorcycle, bus, truck, person, total, fps FROM traffic_logs
