WITH {note_lines}
SELECT file_id, line_no, pos, word FROM note_tokens
