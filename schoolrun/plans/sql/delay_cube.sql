SELECT window_start, borough, reason, slot,
       count(*) AS incidents,
       count(*) FILTER (delay_min >= 0) AS valid_delays,
       count(*) FILTER (delay_min > 30) AS long_delays,
       avg(delay_min) FILTER (delay_min >= 0) AS avg_delay_min
FROM (SELECT block_start AS window_start, borough, reason, coalesce(slot, 'OFF') AS slot, delay_min
      FROM archive_rows)
GROUP BY CUBE (window_start, borough, reason, slot)
HAVING count(*) > 0
