WITH numbers AS (
    SELECT incident_no, min(occurred_on) AS occurred_on,
           list(stated ORDER BY stated) FILTER (origin = 'export') AS exported,
           list(stated ORDER BY stated) FILTER (origin = 'feed') AS streamed
    FROM (SELECT DISTINCT incident_no, origin, occurred_on,
                 (occurred_at, borough, reason, company, delay_min) AS stated
          FROM all_incidents WHERE incident_no <> '')
    GROUP BY incident_no
)
SELECT occurred_on,
       count(*) FILTER (exported = streamed) AS matching,
       count(*) FILTER (exported <> streamed) AS differing,
       count(*) FILTER (streamed IS NULL) AS export_only,
       count(*) FILTER (exported IS NULL) AS feed_only
FROM numbers GROUP BY ALL
