-- Every telemetry line split and typed; reject_reason is the first reason it cannot be used.
fields AS (
  SELECT line_id, file_path, line_no, received_at, line, string_split(line, ',') AS f
  FROM telemetry_lines
), typed AS (
  SELECT line_id, file_path, line_no, received_at, line, len(f) AS n, f[1] AS device_id,
    CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN TRY_CAST(f[23] AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(f[24], '[+-]?[0-9]+') THEN TRY_CAST(f[24] AS INTEGER) END AS mo,
    CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS INTEGER) END AS d,
    CASE WHEN strpos(f[21], ' ') > 0 THEN substr(f[21], strpos(f[21], ' ') + 1) END AS tok,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS cur,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS soc,
    CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS max_temp,
    CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS min_temp
  FROM fields
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tok, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND y BETWEEN 1 AND 9999
      THEN TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE)
           + to_seconds(CAST(split_part(tok, ':', 1) AS INTEGER) * 3600
                        + CAST(split_part(tok, ':', 2) AS INTEGER) * 60
                        + CAST(split_part(tok, ':', 3) AS INTEGER)) END AS ts
  FROM typed
), validated AS (
  SELECT *,
    CASE WHEN n < 25 THEN 'too_few_fields'
         WHEN device_id = '' THEN 'missing_device'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN cur IS NULL OR soc IS NULL OR max_temp IS NULL OR min_temp IS NULL THEN 'bad_number'
    END AS reject_reason
  FROM timed
), samples AS (
  SELECT line_id, file_path, received_at, line, device_id, CAST(ts AS TIMESTAMP) AS ts,
         CASE WHEN cur = 0 THEN 0.0 ELSE cur END AS current, CASE WHEN soc = 0 THEN 0.0 ELSE soc END AS soc,
         max_temp, min_temp
  FROM validated WHERE reject_reason IS NULL
)
