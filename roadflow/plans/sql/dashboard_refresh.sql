-- Every figure of the dashboard for each period, as of 2025-03-26.
WITH p AS (
  SELECT * FROM (
    SELECT *, unnest([
      CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END,
      CASE WHEN CAST(timestamp AS DATE) = DATE '2025-03-26' THEN 'today' END,
      CASE WHEN CAST(timestamp AS DATE) = DATE '2025-03-25' THEN 'yesterday' END,
      CASE WHEN timestamp >= TIMESTAMP '2025-03-24' THEN 'this_week' END]) AS period
    FROM traffic_logs) WHERE period IS NOT NULL
), h AS (
  SELECT period, hour(timestamp) AS hour, coalesce(sum(total), 0) AS hour_sum FROM p WHERE timestamp IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT period, hour, hour_sum, row_number() OVER (PARTITION BY period ORDER BY hour_sum DESC, hour) AS place FROM h
), m AS (
  SELECT period, coalesce(sum(total), 0)::DOUBLE AS total_vehicles, round_even(avg(total) * 10, 0) / 10 AS avg_per_row FROM p GROUP BY 1
), b AS (
  SELECT period, 'classes' AS panel, '' AS bucket, car, motorcycle, bus, truck, person FROM p
  UNION ALL SELECT period, 'hour', strftime(timestamp, '%H'), car, motorcycle, bus, truck, person FROM p WHERE timestamp IS NOT NULL
  UNION ALL SELECT period, 'minute', strftime(timestamp, '%H:%M'), car, motorcycle, bus, truck, person FROM p WHERE timestamp IS NOT NULL
), s AS (
  SELECT period, panel, bucket, coalesce(sum(car), 0)::DOUBLE AS car, coalesce(sum(motorcycle), 0)::DOUBLE AS motorcycle,
         coalesce(sum(bus), 0)::DOUBLE AS bus, coalesce(sum(truck), 0)::DOUBLE AS truck, coalesce(sum(person), 0)::DOUBLE AS person
  FROM b GROUP BY 1, 2, 3
)
SELECT period, panel, bucket, unnest(['car', 'motorcycle', 'bus', 'truck', 'person']) AS series, unnest([car, motorcycle, bus, truck, person]) AS value FROM s
UNION ALL
SELECT m.period, 'metrics', '', unnest(['total_vehicles', 'avg_per_row', 'peak_hour', 'peak_count']),
       unnest([total_vehicles, avg_per_row, k.hour::DOUBLE, k.hour_sum::DOUBLE])
FROM m LEFT JOIN k ON k.period = m.period AND k.place = 1
