WITH first_seen AS (
  SELECT line, arg_min(file_path, (received_at, file_path)) AS first_file, min((received_at, file_path)) AS first_at
  FROM telemetry_lines GROUP BY line
), per_line AS (
  SELECT t.file_path, t.received_at, t.line_no, f.first_file, (t.received_at, t.file_path) > f.first_at AS repeats
  FROM telemetry_lines t JOIN first_seen f USING (line)
)
SELECT file_path, received_at, count(*) AS lines, arg_max(first_file, line_no) AS first_copy_of
FROM per_line GROUP BY file_path, received_at HAVING bool_and(repeats)
