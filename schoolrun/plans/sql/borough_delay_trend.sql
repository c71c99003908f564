WITH counted AS (
    SELECT borough, occurred_on AS day, delay_min FROM archive_rows WHERE for_boroughs
), calendar AS (
    SELECT borough, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY)
                            FROM counted))::DATE AS occurred_on
    FROM (SELECT DISTINCT borough FROM counted)
)
SELECT calendar.borough, occurred_on,
       count(*) FILTER (day = occurred_on) AS incidents,
       avg(delay_min) FILTER (day = occurred_on) AS avg_delay_min,
       avg(delay_min) FILTER (day > occurred_on - 7) AS avg_7d_min,
       avg(delay_min) FILTER (day <= occurred_on - 7) AS previous_7d_min
FROM calendar
LEFT JOIN counted ON counted.borough = calendar.borough
                 AND day BETWEEN occurred_on - 13 AND occurred_on
GROUP BY calendar.borough, occurred_on
