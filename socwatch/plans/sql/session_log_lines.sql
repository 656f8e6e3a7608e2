WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}, closed AS (
  SELECT *, coalesce(resume_soc, end_soc) AS e FROM sessions WHERE closed_by <> 'end_of_data'
)
SELECT device_id, start_line_id,
       concat_ws(' ', device_id, strftime(start_ts, '%Y/%m/%d %-H:%M:%S'), strftime(end_ts, '%Y/%m/%d %-H:%M:%S'),
                 CASE WHEN start_soc = floor(start_soc) THEN CAST(CAST(start_soc AS BIGINT) AS VARCHAR) ELSE CAST(start_soc AS VARCHAR) END,
                 CASE WHEN e = floor(e) THEN CAST(CAST(e AS BIGINT) AS VARCHAR) ELSE CAST(e AS VARCHAR) END,
                 type, CAST(max_temp AS VARCHAR), CAST(min_temp AS VARCHAR)) AS line
FROM closed
