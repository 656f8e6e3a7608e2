WITH {parsed_samples}, files AS (
  SELECT device_id, file_path, received_at, max(ts) AS file_max FROM samples GROUP BY 1, 2, 3
), thr AS (
  SELECT device_id, file_path,
         max(file_max) OVER (PARTITION BY device_id ORDER BY received_at, file_path
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS threshold
  FROM files
), flagged AS (
  SELECT s.device_id, s.ts, t.threshold, coalesce(s.ts < t.threshold, false) AS late
  FROM samples s JOIN thr t USING (device_id, file_path)
)
SELECT device_id, count(*) AS samples, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(max(CASE WHEN late THEN CAST(epoch(threshold) - epoch(ts) AS BIGINT) END), 0) AS max_lag_seconds
FROM flagged GROUP BY device_id
