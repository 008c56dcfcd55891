SELECT file_path, line_no, raw_line, reason FROM landed_lines WHERE reason IS NOT NULL
