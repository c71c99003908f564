SELECT window_start, rank, company, score
FROM company_ranks JOIN closings USING (window_hours, window_start)
WHERE origin = 'feed' AND window_hours = 24 AND rank <= 5
