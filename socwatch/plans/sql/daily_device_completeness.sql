WITH {parsed_samples}
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS actual, count(*) / 2880.0 * 100 AS pct,
       printf('%d.%02d%%', ((count(*) * 20000 + 2880) // 5760) // 100, ((count(*) * 20000 + 2880) // 5760) % 100) AS pct_label
FROM samples GROUP BY device_id, CAST(ts AS DATE)
