WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}
SELECT device_id, CAST(start_ts AS DATE) AS day, type, count(*) AS sessions,
       CAST(sum(date_sub('minute', start_ts, end_ts)) AS BIGINT) AS total_minutes, sum(end_soc - start_soc) AS soc_change,
       max(max_temp) AS max_temp, min(min_temp) AS min_temp
FROM sessions GROUP BY device_id, CAST(start_ts AS DATE), type
