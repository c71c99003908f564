SELECT query_no, window_hours, window_start, incidents, line
FROM report_lines JOIN closings USING (window_hours, window_start) WHERE origin = 'feed'
