-- Mean vehicles per snapshot by camera, day type and hour of day.
SELECT camera_id, CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(timestamp) AS INTEGER) AS hour,
       avg(coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0)) AS density,
       count(*) AS rows, count(DISTINCT CAST(timestamp AS DATE)) AS dates,
       CASE WHEN avg(coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0)) < 30 THEN 'low'
            WHEN avg(coalesce(car, 0) + coalesce(motorcycle, 0) + coalesce(bus, 0) + coalesce(truck, 0)) < 60 THEN 'medium'
            ELSE 'high' END AS level
FROM traffic_logs WHERE timestamp IS NOT NULL AND camera_id IS NOT NULL GROUP BY 1, 2, 3
