SELECT window_hours, window_start,
       row_number() OVER (PARTITION BY window_hours, window_start
                          ORDER BY avg_delay_min DESC, borough) AS rank,
       borough, incidents, avg_delay_min
FROM borough_averages WHERE origin = 'archive'
