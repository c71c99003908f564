SELECT window_hours, window_start, company, points, score FROM company_ranks WHERE origin = 'feed'
