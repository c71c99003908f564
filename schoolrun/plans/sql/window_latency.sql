SELECT query_no, window_hours, window_start, closed_at, count(*) AS incidents,
       min(epoch_us(closed_at) - epoch_us(arrived_at)) // 1000 AS latency_ms
FROM published_incidents GROUP BY ALL
