-- Frames per second per session over aligned one-second windows.
WITH f AS (SELECT DISTINCT camera_id, session_id, frame_no, ts FROM frames),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id ORDER BY frame_no))) / 1e6 AS gap FROM f)
SELECT camera_id, session_id, date_trunc('second', ts) AS second_start, count(*) / sum(gap) AS fps
FROM g WHERE gap > 0 GROUP BY 1, 2, 3
