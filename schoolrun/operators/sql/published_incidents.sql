-- Each feed incident once per report and closed window in which it is counted in time.
SELECT * FROM (SELECT *, unnest([1, 2, 3]) AS query_no FROM closed_incidents)
WHERE arrived_at <= closed_at
  AND [for_boroughs, slot IS NOT NULL, for_scores][query_no]
  AND (query_no = 1 OR window_hours < 720)
