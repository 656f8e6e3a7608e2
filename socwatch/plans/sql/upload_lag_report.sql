WITH {parsed_samples}, per_file AS (
  SELECT file_path, CAST(epoch(any_value(received_at)) - epoch(max(ts)) AS BIGINT) AS lag FROM samples GROUP BY file_path
), dev AS (SELECT DISTINCT file_path, device_id FROM samples)
SELECT device_id, count(*) AS files, max(lag) AS max_lag_seconds,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS median_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS files_over_hour
FROM dev JOIN per_file USING (file_path) GROUP BY device_id
