WITH kept AS (
    SELECT * FROM feed_incidents
    QUALIFY incident_no = '' OR 1 = row_number()
        OVER (PARTITION BY incident_no ORDER BY arrived_at DESC, message_id DESC)
), restated AS (
    SELECT week_start AS window_start, company,
           row_number() OVER (PARTITION BY week_start
                              ORDER BY sum(points) DESC, company) AS restated_rank,
           sum(points)::DOUBLE / 10 AS restated_score
    FROM kept WHERE for_scores GROUP BY week_start, company
), reported AS (
    SELECT window_start, company, rank AS reported_rank, score AS reported_score
    FROM company_ranks WHERE origin = 'feed' AND window_hours = 168
)
SELECT * FROM reported FULL JOIN restated USING (window_start, company)
WHERE reported_rank <= 5 OR restated_rank <= 5
