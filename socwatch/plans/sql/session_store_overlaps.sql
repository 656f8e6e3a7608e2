WITH s AS (SELECT DISTINCT ON (device_id, start_ts) * FROM session_store)
SELECT a.device_id, a.start_ts AS a_start_ts, b.start_ts AS b_start_ts, a.type AS a_type, b.type AS b_type,
       CAST(epoch(least(a.end_ts, b.end_ts)) - epoch(b.start_ts) AS BIGINT) AS overlap_seconds
FROM s a JOIN s b ON a.device_id = b.device_id AND a.start_ts < b.start_ts AND b.start_ts < a.end_ts
