SELECT file.source_name, count(DISTINCT file_path) AS file_count,
       count(line_no) - count(reason) AS good_lines, count(reason) AS bad_lines
FROM landed_files file LEFT JOIN landed_lines USING (file_path)
WHERE file.is_direct
GROUP BY file.source_name
