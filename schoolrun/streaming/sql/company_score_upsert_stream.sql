SELECT week_start AS window_start, company, count(*) AS incidents,
       sum(points)::DOUBLE / 10 AS score, max(arrived_at) AS last_arrived_at
FROM feed_incidents WHERE for_scores GROUP BY ALL
