WITH {parsed_samples}
SELECT min(line_id) AS line_id, device_id, ts, current, soc, max_temp, min_temp, count(*) AS copies
FROM samples GROUP BY device_id, ts, current, soc, max_temp, min_temp
