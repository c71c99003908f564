SELECT window_hours, window_start,
       list(struct_pack(borough, incidents, avg_delay_min) ORDER BY borough) AS entries
FROM borough_averages WHERE origin = 'feed' GROUP BY ALL
