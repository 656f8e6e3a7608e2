WITH {parsed_samples}, w AS (
  SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts, line_id) AS prev FROM samples
)
SELECT device_id, prev AS gap_start, ts AS gap_end, CAST(epoch(ts) - epoch(prev) AS BIGINT) AS gap_seconds
FROM w WHERE prev IS NOT NULL AND epoch(ts) - epoch(prev) >= 1800
