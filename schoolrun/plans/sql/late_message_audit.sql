SELECT message_id, window_hours, window_start, closed_at,
       (epoch_us(arrived_at) - epoch_us(closed_at)) // 1000 AS missed_by_ms
FROM closed_incidents WHERE arrived_at > closed_at
