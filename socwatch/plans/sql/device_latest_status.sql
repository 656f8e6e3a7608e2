WITH {parsed_samples}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, line_id DESC) AS r,
         min(ts) OVER (PARTITION BY device_id) AS first_ts, count(*) OVER (PARTITION BY device_id) AS samples_n
  FROM samples
)
SELECT device_id, first_ts, ts AS last_ts, soc AS last_soc, current AS last_current,
       max_temp AS last_max_temp, min_temp AS last_min_temp, samples_n AS samples
FROM ranked WHERE r = 1
