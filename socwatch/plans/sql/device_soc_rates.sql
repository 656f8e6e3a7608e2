WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}, durations AS (
  SELECT *, date_sub('minute', start_ts, end_ts) AS m FROM sessions
)
SELECT device_id, type, count(*) AS sessions, CAST(sum(m) AS BIGINT) AS total_minutes,
       sum(end_soc - start_soc) AS soc_change, sum(end_soc - start_soc) / (sum(m) / 60.0) AS soc_per_hour
FROM durations WHERE m > 0 GROUP BY device_id, type
