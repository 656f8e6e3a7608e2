WITH RECURSIVE {parsed_samples}, {session_walk_k4}
SELECT device_id,
  coalesce(list({ts: start_ts, line_id: start_line_id, soc: start_soc} ORDER BY start_ts, start_line_id) FILTER (WHERE type = 'charge'), []) AS charge_starts,
  coalesce(list({ts: end_ts, line_id: end_line_id, soc: end_soc} ORDER BY end_ts, end_line_id) FILTER (WHERE type = 'charge'), []) AS charge_ends,
  coalesce(list({ts: start_ts, line_id: start_line_id, soc: start_soc} ORDER BY start_ts, start_line_id) FILTER (WHERE type = 'discharge'), []) AS discharge_starts,
  coalesce(list({ts: end_ts, line_id: end_line_id, soc: end_soc} ORDER BY end_ts, end_line_id) FILTER (WHERE type = 'discharge'), []) AS discharge_ends
FROM sessions GROUP BY device_id
