SELECT window_start, slot, rank, reason, incidents
FROM reason_ranks JOIN closings USING (window_hours, window_start)
WHERE origin = 'feed' AND window_hours = 24 AND rank <= 3
