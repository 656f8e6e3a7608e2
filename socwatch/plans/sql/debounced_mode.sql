WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT line_id, device_id, ts, sgn AS sign, c AS counter, confirms,
       CASE mode WHEN -1 THEN 'charge' WHEN 1 THEN 'discharge' END AS mode
FROM walked
