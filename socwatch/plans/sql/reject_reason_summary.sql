WITH {parsed_samples}
SELECT CAST(received_at AS DATE) AS received_date, reject_reason, count(*) AS lines,
       count(DISTINCT file_path) AS files, count(DISTINCT CASE WHEN device_id <> '' THEN device_id END) AS devices
FROM validated WHERE reject_reason IS NOT NULL GROUP BY 1, 2
