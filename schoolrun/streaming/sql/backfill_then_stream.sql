SELECT week_start AS window_start, borough,
       count(*) FILTER (origin = 'export') AS from_export,
       count(*) FILTER (origin = 'feed') AS from_feed,
       avg(delay_min) AS avg_delay_min
FROM all_incidents
WHERE for_boroughs AND origin = CASE
    WHEN occurred_on < (SELECT max(occurred_on) FROM all_incidents WHERE origin = 'export')
    THEN 'export' ELSE 'feed' END
GROUP BY ALL
