WITH {note_lines}
SELECT word, count(*) AS count FROM note_tokens GROUP BY word
