WITH scorable AS (
    SELECT *, count(*) OVER (PARTITION BY sender, company) AS mentions
    FROM feed_incidents WHERE sender IS NOT NULL AND slot IS NOT NULL AND delay_min IS NOT NULL
)
SELECT sender,
       first(company ORDER BY mentions DESC, company) FILTER (company IS NOT NULL) AS usual_company,
       count(*) AS incidents,
       count(*) FILTER (company IS NULL) AS without_company,
       sum(if(company IS NULL, points, 0)) / 10 AS missed_score,
       sum(if(company IS NULL, points, 0)) / sum(points) AS missed_share
FROM scorable GROUP BY sender
