SELECT window_start, reason, am_count, pm_count
FROM reason_counts JOIN closings USING (window_hours, window_start)
WHERE origin = 'feed' AND window_hours = 24
