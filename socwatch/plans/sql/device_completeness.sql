WITH {parsed_samples}
SELECT device_id, 3 AS days, 8640 AS expected, count(*) AS actual, count(*) / 8640.0 * 100 AS pct,
       printf('%d.%02d%%', ((count(*) * 20000 + 8640) // 17280) // 100, ((count(*) * 20000 + 8640) // 17280) % 100) AS pct_label
FROM samples
WHERE ts >= TIMESTAMP '2015-05-05 00:00:00' AND ts < TIMESTAMP '2015-05-08 00:00:00'
GROUP BY device_id
