SELECT window_hours, window_start, reason, am_count, pm_count,
       am_count / nullif(sum(am_count) OVER whole, 0) AS am_share,
       pm_count / nullif(sum(pm_count) OVER whole, 0) AS pm_share
FROM reason_counts WHERE origin = 'archive'
WINDOW whole AS (PARTITION BY window_hours, window_start)
