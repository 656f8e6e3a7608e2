WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}, pieces AS (
  SELECT device_id, type, CAST(d AS DATE) AS day,
         epoch(least(end_ts, d + INTERVAL 1 DAY)) - epoch(greatest(start_ts, d)) AS secs
  FROM sessions, generate_series(date_trunc('day', start_ts), date_trunc('day', end_ts), INTERVAL 1 DAY) AS g(d)
)
SELECT device_id, day, CAST(coalesce(sum(secs) FILTER (WHERE type = 'charge'), 0) AS BIGINT) AS charge_seconds,
       CAST(coalesce(sum(secs) FILTER (WHERE type = 'discharge'), 0) AS BIGINT) AS discharge_seconds
FROM pieces WHERE secs > 0 GROUP BY device_id, day
