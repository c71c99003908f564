SELECT DISTINCT ON (record_id) * FROM archive_rows
