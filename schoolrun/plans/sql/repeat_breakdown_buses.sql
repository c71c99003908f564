SELECT company, bus, len(days) AS failure_days, days[-1] AS last_failure,
       list_min(list_transform(days[2:], lambda day, i: day - days[i]))::INT AS min_gap_days,
       (days[-1] - days[1]) / (len(days) - 1) AS mean_gap_days,
       list_max(list_transform(days, lambda first_day:
           len(list_filter(days, lambda day: day - first_day BETWEEN 0 AND 29)))) AS most_in_30_days
FROM (SELECT company, bus, list_sort(list(DISTINCT occurred_on)) AS days
      FROM archive_rows WHERE reason = 'Mechanical Problem' AND company IS NOT NULL AND bus <> ''
      GROUP BY ALL)
WHERE len(days) > 1
