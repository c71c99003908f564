SELECT window_start, borough, incidents,
       delays[(incidents * 50 + 99) // 100] AS p50_min,
       delays[(incidents * 90 + 99) // 100] AS p90_min,
       delays[(incidents * 99 + 99) // 100] AS p99_min,
       delays[incidents] AS max_min,
       long_share
FROM (SELECT week_start AS window_start, borough, count(*) AS incidents,
             list_sort(list(delay_min)) AS delays, avg(if(delay_min > 30, 1, 0)) AS long_share
      FROM archive_rows WHERE for_boroughs GROUP BY ALL)
