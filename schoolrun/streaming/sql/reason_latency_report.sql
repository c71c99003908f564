WITH reasons AS (
    SELECT window_start, reason,
           count(*) FILTER (slot = 'AM') AS am, count(*) FILTER (slot = 'PM') AS pm,
           min(epoch_us(closed_at) - epoch_us(arrived_at)) // 1000 AS waited_ms
    FROM published_incidents WHERE query_no = 2 AND window_hours = 168 GROUP BY ALL
)
SELECT window_start, sum(am + pm)::BIGINT AS incidents, min(waited_ms) AS latency_ms,
       strftime(window_start, '%Y-%m-%dT%H:%M') || ';' || latency_ms
       || ',  AM: ' || array_to_string(list(reason ORDER BY am DESC, reason)[:3], ', ')
       || '; PM: ' || array_to_string(list(reason ORDER BY pm DESC, reason)[:3], ', ') AS line
FROM reasons GROUP BY window_start
