SELECT origin, window_hours, window_start, reason,
       count(*) FILTER (slot = 'AM') AS am_count, count(*) FILTER (slot = 'PM') AS pm_count
FROM windowed_incidents WHERE slot IS NOT NULL AND window_hours < 720
GROUP BY ALL
