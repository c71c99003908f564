SELECT query_no, window_hours, window_start, line FROM report_lines WHERE origin = 'archive'
