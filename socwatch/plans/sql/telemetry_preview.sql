WITH {parsed_samples}
SELECT CAST(row_number() OVER (ORDER BY device_id, ts, line_id) AS INTEGER) AS rank,
       line_id, device_id, ts, current, soc, max_temp, min_temp
FROM samples ORDER BY device_id, ts, line_id LIMIT 10
