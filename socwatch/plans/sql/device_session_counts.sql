WITH RECURSIVE {parsed_samples}, {session_walk_k5_gap30}
SELECT device_id, count(*) FILTER (WHERE type = 'charge') AS charges, count(*) FILTER (WHERE type = 'discharge') AS discharges,
       count(*) FILTER (WHERE closed_by = 'flip') AS by_flip, count(*) FILTER (WHERE closed_by = 'gap') AS by_gap,
       count(*) FILTER (WHERE closed_by = 'end_of_data') AS open,
       CAST(coalesce(sum(date_sub('minute', start_ts, end_ts)) FILTER (WHERE type = 'charge'), 0) AS BIGINT) AS charge_minutes,
       CAST(coalesce(sum(date_sub('minute', start_ts, end_ts)) FILTER (WHERE type = 'discharge'), 0) AS BIGINT) AS discharge_minutes
FROM sessions GROUP BY device_id
