SELECT window_hours, window_start, window_end, borough, count(*) AS incidents
FROM windowed_incidents WHERE origin = 'feed' GROUP BY ALL
