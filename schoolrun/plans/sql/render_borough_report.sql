SELECT window_hours, window_start, line FROM report_lines WHERE origin = 'feed' AND query_no = 1
