WITH {parsed_samples}
SELECT device_id, date_trunc('hour', ts) AS hour, count(*) AS samples, count(DISTINCT ts) AS distinct_ts,
       count(*) > 120 AS over
FROM samples GROUP BY device_id, date_trunc('hour', ts)
