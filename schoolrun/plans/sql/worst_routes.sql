SELECT window_start, borough,
       row_number() OVER (PARTITION BY window_start, borough
                          ORDER BY rider_minutes DESC, route) AS rank,
       route, incidents, delay_sum, rider_minutes
FROM (SELECT block_start AS window_start, borough, route,
             count(*) AS incidents, sum(delay_min)::BIGINT AS delay_sum,
             sum(if(riders > 0, delay_min * riders, 0))::BIGINT AS rider_minutes
      FROM archive_records WHERE delay_min BETWEEN 0 AND 720 AND borough <> '' AND route <> ''
      GROUP BY ALL)
QUALIFY rank <= 10
