-- Distinct decoded log rows of the topic.
WITH e AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) END AS jt FROM traffic_events
), d AS (
  SELECT kafka_ts,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(json_extract_string(payload, '$.timestamp'), '%Y-%m-%d %H:%M:%S') END AS timestamp,
         json_extract_string(payload, '$.camera_id') AS camera_id,
         CASE WHEN json_type(payload, '$.car') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.car') AS INTEGER) END AS car,
         CASE WHEN json_type(payload, '$.motorcycle') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.motorcycle') AS INTEGER) END AS motorcycle,
         CASE WHEN json_type(payload, '$.bus') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.bus') AS INTEGER) END AS bus,
         CASE WHEN json_type(payload, '$.truck') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.truck') AS INTEGER) END AS truck,
         CASE WHEN json_type(payload, '$.person') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.person') AS INTEGER) END AS person,
         CASE WHEN json_type(payload, '$.total') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.total') AS INTEGER) END AS total,
         CASE WHEN json_type(payload, '$.fps') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(payload, '$.fps') AS DOUBLE) END AS fps
  FROM e WHERE jt = 'OBJECT'
), g AS (SELECT * FROM d WHERE timestamp IS NOT NULL),
u AS (SELECT DISTINCT timestamp, camera_id, car, motorcycle, bus, truck, person, total, fps FROM g)
SELECT * FROM u
