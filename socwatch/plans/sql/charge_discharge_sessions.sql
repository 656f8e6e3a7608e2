WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT device_id, type, start_line_id, start_ts, end_line_id, end_ts, start_soc, end_soc, resume_soc, max_temp, min_temp, closed_by FROM sessions
