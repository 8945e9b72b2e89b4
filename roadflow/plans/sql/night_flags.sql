-- Every log row with Friday-night and Saturday-night flags.
SELECT *, coalesce(isodow(timestamp) = 5 AND hour(timestamp) >= 18, false) AS is_friday_night, coalesce(isodow(timestamp) = 6 AND hour(timestamp) >= 18, false) AS is_saturday_night FROM traffic_logs
