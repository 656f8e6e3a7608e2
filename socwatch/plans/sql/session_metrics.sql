WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT device_id, type, start_line_id, start_ts, end_line_id, end_ts, start_soc, end_soc, max_temp, min_temp, closed_by,
       date_sub('minute', start_ts, end_ts) AS duration_min, end_soc - start_soc AS soc_delta,
       device_id || ' ' || strftime(start_ts, '%Y/%m/%d %-H:%M:%S') AS row_key
FROM sessions
