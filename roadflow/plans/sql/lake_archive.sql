-- The archived log: every row with its date.
SELECT *, CAST(timestamp AS DATE) AS date FROM traffic_logs
