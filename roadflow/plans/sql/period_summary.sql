-- The as_of day's summary: sum and rounded mean of total, peak hour, row count.
WITH d AS (SELECT * FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00'),
h AS (SELECT CAST(hour(timestamp) AS INTEGER) AS hr, CAST(coalesce(sum(total), 0) AS BIGINT) AS s FROM d GROUP BY 1),
p AS (SELECT hr, s FROM h ORDER BY s DESC, hr LIMIT 1)
SELECT CAST(coalesce(sum(total), 0) AS BIGINT) AS total_vehicles,
       round_even(avg(total) * 10, 0) / 10 AS avg_per_row,
       (SELECT hr FROM p) AS peak_hour, (SELECT s FROM p) AS peak_count, count(*) AS row_count
FROM d HAVING count(*) > 0
