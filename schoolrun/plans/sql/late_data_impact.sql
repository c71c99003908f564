SELECT window_start, borough,
       count(*) FILTER (arrived_at <= closed_at) AS published_incidents,
       avg(delay_min) FILTER (arrived_at <= closed_at) AS published_avg_min,
       count(*) AS complete_incidents,
       avg(delay_min) AS complete_avg_min
FROM closed_incidents WHERE window_hours = 24 AND for_boroughs GROUP BY ALL
