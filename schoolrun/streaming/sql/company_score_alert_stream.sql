SELECT company, occurred_on, min(ingested_at) AS alerted_at,
       min(points)::DOUBLE / 10 AS score, min(incidents) AS incidents
FROM (SELECT company, occurred_on, ingested_at,
             sum(points) OVER so_far AS points, count(*) OVER so_far AS incidents
      FROM archive_rows WHERE for_scores
      WINDOW so_far AS (PARTITION BY company, occurred_on ORDER BY ingested_at))
WHERE points >= 15 GROUP BY company, occurred_on
