-- Lines of every note body (a final line ending starts no line) and their space-separated tokens.
parts AS (
  SELECT file_id, string_split(body, chr(10)) AS p FROM note_files
), exploded AS (
  SELECT file_id, len(p) AS n, unnest(p) AS l, generate_subscripts(p, 1) AS i FROM parts
), note_lines AS (
  SELECT file_id, CAST(i AS INTEGER) AS line_no,
         CASE WHEN i < n THEN regexp_replace(l, chr(13) || '$', '') ELSE l END AS line
  FROM exploded WHERE NOT (i = n AND l = '')
), token_lists AS (
  SELECT file_id, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM note_lines
), note_tokens AS (
  SELECT file_id, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM token_lists
)
