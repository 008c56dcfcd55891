SELECT file_path, modified_at, split_part(file_path, '/', 3) AS source_name,
       regexp_full_match(file_path, 'landing/FileIngest/[^/]+/[^/]+') AS is_direct,
       regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
       string_split(lines[1], ',') AS header
FROM lake_files
WHERE starts_with(file_path, 'landing/') AND file_text IS NOT NULL
