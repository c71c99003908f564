WITH replayed AS (
    SELECT window_hours, window_start, window_end,
           max(occurred_at) OVER (
               PARTITION BY window_hours ORDER BY epoch_us(arrived_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM windowed_incidents WHERE origin = 'feed'
), settings AS (
    SELECT unnest([1, 60, 3600, 21600, 86400, 604800]) AS allowance_s, window_hours
    FROM (SELECT unnest([24, 168, 720]) AS window_hours)
)
SELECT allowance_s, settings.window_hours,
       count(window_start) AS dropped,
       count(window_start) / (SELECT nullif(count(*), 0) FROM feed_incidents) AS dropped_share,
       count(DISTINCT window_start) AS windows_affected
FROM settings
LEFT JOIN replayed ON replayed.window_hours = settings.window_hours
                  AND newest_before >= window_end + to_seconds(allowance_s)
GROUP BY allowance_s, settings.window_hours
