SELECT file_path, uploads, feed, run_date, status, len(entries) AS record_count, strlen(file_text) AS size_bytes
FROM current_files
