SELECT block_start AS window_start, borough,
       count(*) AS incidents,
       count(*) FILTER (delay_rule = 'blank') AS blank_delays,
       count(*) FILTER (delay_min > 720) AS over_cap,
       avg(delay_min) AS avg_delay_min,
       avg(delay_min) FILTER (delay_rule <> 'blank') AS avg_without_blank,
       avg(delay_min) FILTER (delay_min <= 720) AS avg_within_cap,
       avg(delay_min) FILTER (delay_rule <> 'blank' AND delay_min <= 720) AS avg_strict
FROM feed_incidents WHERE for_boroughs GROUP BY ALL
