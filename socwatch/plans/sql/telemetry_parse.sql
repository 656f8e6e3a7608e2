WITH {parsed_samples}
SELECT line_id, device_id, ts, current, soc, max_temp, min_temp FROM samples
