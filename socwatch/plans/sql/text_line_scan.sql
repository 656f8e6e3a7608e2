WITH {note_lines}
SELECT file_id, line_no, line FROM note_lines
