WITH {parsed_samples}
SELECT device_id, ts, count(*) AS copies, count(DISTINCT line) AS distinct_lines, count(DISTINCT file_path) AS files,
       count(DISTINCT (current, soc, max_temp, min_temp)) = 1 AS identical
FROM samples GROUP BY device_id, ts HAVING count(*) >= 2
