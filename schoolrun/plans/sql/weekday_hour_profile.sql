WITH records AS (
    SELECT borough, isodow(occurred_at)::INT AS weekday_no, hour(occurred_at)::INT AS hour_no,
           reason, delay_min,
           count(*) OVER (PARTITION BY borough, weekday_no, hour_no, reason) AS alike
    FROM archive_records WHERE borough <> ''
), weekdays AS (
    SELECT isodow(day)::INT AS weekday_no, count(*) AS dates
    FROM (SELECT unnest(generate_series(min(occurred_on), max(occurred_on), INTERVAL 1 DAY)) AS day
          FROM archive_rows)
    GROUP BY ALL
)
SELECT borough, weekday_no, hour_no,
       count(*) AS incidents,
       count(*) / min(dates) AS incidents_per_day,
       avg(delay_min) FILTER (delay_min >= 0) AS avg_delay_min,
       first(reason ORDER BY alike DESC, reason) AS top_reason
FROM records JOIN weekdays USING (weekday_no) GROUP BY ALL
