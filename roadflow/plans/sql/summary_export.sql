-- The as_of day's summary as metric,value text rows.
WITH d AS (SELECT * FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00'),
h AS (SELECT CAST(hour(timestamp) AS INTEGER) AS hr, CAST(coalesce(sum(total), 0) AS BIGINT) AS s FROM d GROUP BY 1),
p AS (SELECT hr, s FROM h ORDER BY s DESC, hr LIMIT 1),
s AS (
  SELECT CAST(coalesce(sum(total), 0) AS BIGINT) AS t, round_even(avg(total) * 10, 0) / 10 AS a, count(*) AS n
  FROM d HAVING count(*) > 0
)
SELECT 'total_kendaraan' AS metric, CAST(t AS VARCHAR) AS value FROM s
UNION ALL SELECT 'avg_per_jam', CAST(a AS VARCHAR) FROM s
UNION ALL SELECT 'peak_hour', 'Jam ' || CAST((SELECT hr FROM p) AS VARCHAR) || ':00' FROM s
UNION ALL SELECT 'peak_count', CAST((SELECT s FROM p) AS VARCHAR) FROM s
UNION ALL SELECT 'total_baris', CAST(n AS VARCHAR) FROM s
