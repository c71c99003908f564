WITH weekly AS (SELECT * FROM company_ranks WHERE origin = 'archive' AND window_hours = 168)
SELECT now.window_start, now.company, now.mechanical, now.traffic, now.other, now.score, now.rank,
       earlier.rank AS previous_rank
FROM weekly AS now
LEFT JOIN weekly AS earlier ON earlier.company = now.company
                           AND earlier.window_start = now.window_start - INTERVAL 168 HOURS
