SELECT window_hours, window_start, company, mechanical, traffic, other
FROM company_ranks WHERE origin = 'feed'
