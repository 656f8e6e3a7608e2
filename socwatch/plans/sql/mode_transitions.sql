WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT device_id, CASE mode_before WHEN -1 THEN 'charge' WHEN 1 THEN 'discharge' END AS from_mode,
       CASE mode WHEN -1 THEN 'charge' WHEN 1 THEN 'discharge' END AS to_mode,
       a_line AS anchor_line_id, a_ts AS anchor_ts, a_soc AS anchor_soc, line_id AS confirmed_line_id, ts AS confirmed_ts
FROM walked WHERE transition
