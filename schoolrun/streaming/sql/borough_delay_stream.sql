SELECT window_start, borough, avg_delay_min
FROM borough_averages JOIN closings USING (window_hours, window_start)
WHERE origin = 'feed' AND window_hours = 24
