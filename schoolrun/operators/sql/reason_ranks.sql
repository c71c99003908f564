SELECT origin, window_hours, window_start, slot,
       row_number() OVER (PARTITION BY origin, window_hours, window_start, slot
                          ORDER BY incidents DESC, reason) AS rank,
       reason, incidents
FROM (SELECT *, unnest(['AM', 'PM']) AS slot, unnest([am_count, pm_count]) AS incidents
      FROM reason_counts)
