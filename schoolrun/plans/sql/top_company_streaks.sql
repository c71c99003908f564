WITH leaders AS (
    SELECT *, window_start - INTERVAL 168 HOURS IS DISTINCT FROM lag(window_start)
                  OVER (PARTITION BY company ORDER BY window_start) AS starts_streak
    FROM company_ranks WHERE origin = 'archive' AND window_hours = 168 AND rank <= 5
)
SELECT company, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS weeks, min(rank) AS best_rank
FROM (SELECT *, count_if(starts_streak) OVER (PARTITION BY company ORDER BY window_start) AS streak
      FROM leaders)
GROUP BY company, streak
