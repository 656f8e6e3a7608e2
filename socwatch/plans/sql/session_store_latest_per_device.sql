WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY start_ts DESC) AS r,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM (SELECT DISTINCT ON (device_id, start_ts) * FROM session_store)
)
SELECT device_id, start_ts, type, end_ts, end_soc, closed_by, n AS sessions FROM s WHERE r = 1
