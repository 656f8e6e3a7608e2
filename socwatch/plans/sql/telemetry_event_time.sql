WITH {parsed_samples}
SELECT line_id, CAST(ts AS TIMESTAMP) AS ts, CAST(ts AS DATE) AS event_date FROM validated WHERE n >= 25
