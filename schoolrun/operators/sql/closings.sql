-- When each window of the feed closes. Windows that stay open are absent.
SELECT window_hours, window_start, min(arrived_at) AS closed_at
FROM (SELECT DISTINCT window_hours, window_start, window_end
      FROM windowed_incidents WHERE origin = 'feed')
JOIN feed_incidents ON occurred_at >= window_end + INTERVAL 1 SECOND
GROUP BY ALL
