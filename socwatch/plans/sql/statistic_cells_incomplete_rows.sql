WITH d AS (
  SELECT row_key, list(DISTINCT qualifier) AS q FROM statistic_cells WHERE family = 'data' GROUP BY row_key
), l AS (
  SELECT row_key, q, string_split(split_part(row_key, ' ', 2), '/') AS ymd FROM d
), r AS (
  SELECT row_key, q,
         CASE WHEN length(ymd[2]) = 2 AND length(ymd[3]) = 2 THEN 'stream' ELSE 'batch' END AS layout
  FROM l
), m AS (
  SELECT row_key, layout, CAST(len(q) AS BIGINT) AS present,
         list_filter(CASE WHEN layout = 'stream'
                          THEN ['ID', 'TYPE', 'STARTTIME', 'ENDTIME', 'DURATION', 'STARTSOC', 'ENDSOC', 'DIFFERENCESOC', 'MAXTEMPERATURE', 'MINTEMPERATURE']
                          ELSE ['ID', 'TYPE', 'STARTTIME', 'ENDTIME', 'DURATION', 'STARTSOC', 'ENDSOC', 'DIFFERENCESOC'] END,
                     lambda x: NOT list_contains(q, x)) AS missing
  FROM r
)
SELECT row_key, layout, present, missing FROM m WHERE len(missing) > 0
