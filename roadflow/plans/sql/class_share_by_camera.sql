-- Share of each class per camera over all history.
WITH s AS (SELECT camera_id, CAST(sum(coalesce(car, 0)) AS BIGINT) AS car, CAST(sum(coalesce(motorcycle, 0)) AS BIGINT) AS motorcycle, CAST(sum(coalesce(bus, 0)) AS BIGINT) AS bus, CAST(sum(coalesce(truck, 0)) AS BIGINT) AS truck, CAST(sum(coalesce(person, 0)) AS BIGINT) AS person FROM traffic_logs WHERE camera_id IS NOT NULL GROUP BY 1),
u AS (
  SELECT camera_id, 'car' AS class_name, car AS cnt FROM s
  UNION ALL SELECT camera_id, 'motorcycle', motorcycle FROM s
  UNION ALL SELECT camera_id, 'bus', bus FROM s
  UNION ALL SELECT camera_id, 'truck', truck FROM s
  UNION ALL SELECT camera_id, 'person', person FROM s
), t AS (SELECT *, sum(cnt) OVER (PARTITION BY camera_id) AS g FROM u)
SELECT t.camera_id, t.class_name, CAST(t.cnt AS BIGINT) AS count,
       CASE WHEN t.g = 0 THEN NULL ELSE CAST(t.cnt AS DOUBLE) / t.g END AS share,
       c.camera_id IS NOT NULL AS registered
FROM t LEFT JOIN cameras c ON c.camera_id = t.camera_id
