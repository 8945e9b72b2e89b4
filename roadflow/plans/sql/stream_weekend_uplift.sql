-- Weekend against weekday over the whole log stream: difference of sums, direction and mean uplift.
WITH t AS (SELECT CASE WHEN isodow(timestamp) >= 6 THEN 'weekend' ELSE 'weekday' END AS dt, total FROM traffic_logs),
a AS (
  SELECT CAST(coalesce(sum(CASE WHEN dt = 'weekday' THEN total END), 0) AS BIGINT) AS weekday_total,
         CAST(coalesce(sum(CASE WHEN dt = 'weekend' THEN total END), 0) AS BIGINT) AS weekend_total,
         avg(CASE WHEN dt = 'weekday' THEN total END) AS wd, avg(CASE WHEN dt = 'weekend' THEN total END) AS we
  FROM t
), b AS (SELECT *, (coalesce(we, 0) / coalesce(nullif(wd, 0), 1) - 1) * 100 AS pct FROM a)
SELECT weekday_total, weekend_total, CAST(abs(weekend_total - weekday_total) AS BIGINT) AS difference,
       CASE WHEN weekend_total - weekday_total > 0 THEN '↑' ELSE '↓' END AS direction,
       pct AS uplift_pct,
       CASE WHEN pct < 0 THEN '-' ELSE '+' END || CAST(CAST(abs(round_even(pct, 0)) AS BIGINT) AS VARCHAR) || '%' AS uplift_label
FROM b
