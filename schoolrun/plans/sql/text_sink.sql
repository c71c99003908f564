SELECT line FROM report_lines WHERE origin = 'feed' AND query_no = 1 AND window_hours = 24
