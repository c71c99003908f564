SELECT origin, window_hours, window_start, borough,
       count(*) AS incidents, sum(delay_min)::DOUBLE / count(*) AS avg_delay_min
FROM windowed_incidents WHERE for_boroughs
GROUP BY ALL
