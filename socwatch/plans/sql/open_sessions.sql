WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}
SELECT device_id, type, start_line_id, start_ts, end_line_id, end_ts, start_soc, end_soc, max_temp, min_temp
FROM sessions WHERE closed_by = 'end_of_data'
