SELECT window_hours, window_start, rank, company, score
FROM company_ranks WHERE origin = 'feed' AND rank <= 5
