WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}, closed AS (
  SELECT *, coalesce(resume_soc, end_soc) AS e, device_id || ' ' || strftime(start_ts, '%Y/%m/%d %-H:%M:%S') AS row_key
  FROM sessions WHERE closed_by <> 'end_of_data'
), one AS (
  SELECT * FROM closed QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY start_line_id DESC) = 1
), wide AS (
  SELECT row_key, device_id AS "ID", type AS "TYPE", strftime(start_ts, '%Y/%m/%d %-H:%M:%S') AS "STARTTIME",
         strftime(end_ts, '%Y/%m/%d %-H:%M:%S') AS "ENDTIME",
         CAST(date_sub('minute', start_ts, end_ts) AS VARCHAR) AS "DURATION",
         CASE WHEN start_soc = floor(start_soc) THEN CAST(CAST(start_soc AS BIGINT) AS VARCHAR) ELSE CAST(start_soc AS VARCHAR) END AS "STARTSOC",
         CASE WHEN e = floor(e) THEN CAST(CAST(e AS BIGINT) AS VARCHAR) ELSE CAST(e AS VARCHAR) END AS "ENDSOC",
         CAST(e - start_soc AS VARCHAR) AS "DIFFERENCESOC",
         CAST(max_temp AS VARCHAR) AS "MAXTEMPERATURE", CAST(min_temp AS VARCHAR) AS "MINTEMPERATURE"
  FROM one
)
SELECT row_key, 'data' AS family, qualifier, value
FROM (UNPIVOT wide ON "ID", "TYPE", "STARTTIME", "ENDTIME", "DURATION", "STARTSOC", "ENDSOC", "DIFFERENCESOC",
      "MAXTEMPERATURE", "MINTEMPERATURE" INTO NAME qualifier VALUE value)
