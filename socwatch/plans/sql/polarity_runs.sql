WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT line_id, device_id, ts, sgn AS sign, run_no, a_line AS anchor_line_id, a_ts AS anchor_ts, a_soc AS anchor_soc
FROM walked
