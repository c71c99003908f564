-- Each incident once per window size.
SELECT *,
       time_bucket(to_hours(window_hours), occurred_at, TIMESTAMP '1970-01-01') AS window_start,
       window_start + to_hours(window_hours) AS window_end
FROM (SELECT *, unnest([24, 168, 720]) AS window_hours FROM all_incidents)
