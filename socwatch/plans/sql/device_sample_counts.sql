WITH {parsed_samples}
SELECT device_id, count(*) AS actual FROM samples GROUP BY device_id
