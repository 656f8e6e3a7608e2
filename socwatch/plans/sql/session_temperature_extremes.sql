WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}
SELECT device_id, start_line_id, start_ts, max_temp, min_temp FROM sessions
