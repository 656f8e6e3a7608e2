WITH {parsed_samples}
SELECT line_id, device_id, ts, current, soc, max_temp, min_temp FROM samples
WHERE ts >= TIMESTAMP '2015-05-05 00:00:00' AND ts < TIMESTAMP '2015-05-08 00:00:00'
