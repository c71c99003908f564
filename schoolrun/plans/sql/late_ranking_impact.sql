WITH totals AS (
    SELECT window_start, company,
           sum(points) FILTER (arrived_at <= closed_at) AS published, sum(points) AS complete
    FROM closed_incidents WHERE window_hours = 24 AND for_scores GROUP BY ALL
)
SELECT window_start, company,
       CASE WHEN published IS NOT NULL THEN row_number()
           OVER (PARTITION BY window_start ORDER BY published DESC NULLS LAST, company)
       END AS published_rank,
       published / 10 AS published_score,
       row_number()
           OVER (PARTITION BY window_start ORDER BY complete DESC, company) AS complete_rank,
       complete / 10 AS complete_score
FROM totals
QUALIFY published_rank <= 5 OR complete_rank <= 5
