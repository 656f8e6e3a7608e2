WITH {parsed_samples}
SELECT line_id, device_id, ts, CASE WHEN current < 0 THEN -1 ELSE 1 END AS sign FROM samples
