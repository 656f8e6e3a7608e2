WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}, ordered AS (
  SELECT *, lead(start_ts) OVER (PARTITION BY device_id ORDER BY start_ts, start_line_id) AS next_start FROM sessions
)
SELECT device_id, end_ts AS parked_at, next_start AS resumed_at, CAST(epoch(next_start) - epoch(end_ts) AS BIGINT) AS gap_seconds,
       end_soc AS soc_before, resume_soc AS soc_after
FROM ordered WHERE closed_by = 'gap'
