SELECT window_start, borough, count(*) AS incidents, avg(delay_min) AS avg_delay_min
FROM (SELECT *, (occurred_on - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start
      FROM feed_incidents WHERE for_boroughs)
WHERE window_start + INTERVAL 604801 SECONDS <= (SELECT max(occurred_at) FROM feed_incidents)
GROUP BY ALL
