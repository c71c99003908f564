SELECT window_start, count(*) AS incidents,
       min(epoch_us(closed_at) - epoch_us(arrived_at)) // 1000 AS latency_ms,
       strftime(window_start, '%Y-%m-%dT%H:%M') || '; ' || latency_ms AS line
FROM closed_incidents
WHERE window_hours = 720 AND arrived_at <= closed_at AND delay_min >= 0 AND borough <> ''
GROUP BY window_start
