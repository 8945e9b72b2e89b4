-- Weekday against weekend totals over the whole log.
SELECT CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS total_vehicles, avg(total) AS avg_per_row, count(total) AS row_count
FROM traffic_logs WHERE timestamp IS NOT NULL GROUP BY 1
