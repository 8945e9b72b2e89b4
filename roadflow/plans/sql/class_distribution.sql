-- Count and share of each class for the as_of day.
WITH s AS (SELECT CAST(sum(coalesce(car, 0)) AS BIGINT) AS car, CAST(sum(coalesce(motorcycle, 0)) AS BIGINT) AS motorcycle, CAST(sum(coalesce(bus, 0)) AS BIGINT) AS bus, CAST(sum(coalesce(truck, 0)) AS BIGINT) AS truck, CAST(sum(coalesce(person, 0)) AS BIGINT) AS person, count(*) AS n FROM traffic_logs WHERE timestamp >= TIMESTAMP '2025-03-26 00:00:00' AND timestamp < TIMESTAMP '2025-03-27 00:00:00'),
u AS (
  SELECT 'car' AS class_name, car AS cnt FROM s WHERE n > 0
  UNION ALL SELECT 'motorcycle', motorcycle FROM s WHERE n > 0
  UNION ALL SELECT 'bus', bus FROM s WHERE n > 0
  UNION ALL SELECT 'truck', truck FROM s WHERE n > 0
  UNION ALL SELECT 'person', person FROM s WHERE n > 0
), g AS (SELECT sum(cnt) AS g FROM u)
SELECT class_name, CAST(cnt AS BIGINT) AS count,
       CASE WHEN g.g = 0 THEN NULL ELSE CAST(cnt AS DOUBLE) / g.g END AS share
FROM u, g
