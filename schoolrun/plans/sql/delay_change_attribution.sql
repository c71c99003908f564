WITH counted AS (
    SELECT time_bucket(INTERVAL 7 DAY, occurred_at, TIMESTAMP '1970-01-01') AS week, *
    FROM archive_rows WHERE slot IS NOT NULL AND delay_min >= 0 AND borough <> ''
),
boroughs AS (SELECT week, borough, count(*) AS size, avg(delay_min) AS mean FROM counted GROUP BY ALL),
reasons AS (
    SELECT week, borough, reason, count(*) AS size, avg(delay_min) AS mean FROM counted GROUP BY ALL
),
compared AS (
    SELECT DISTINCT now.week AS window_start, now.borough, either.reason,
        now.mean AS b1, past.mean AS b0,
        coalesce(r1.size, 0) / now.size AS s1, coalesce(r0.size, 0) / past.size AS s0,
        coalesce(r1.mean, r0.mean) AS m1, coalesce(r0.mean, r1.mean) AS m0
    FROM boroughs AS now
    JOIN boroughs AS past ON past.borough = now.borough AND past.week = now.week - INTERVAL 7 DAY
    JOIN reasons AS either ON either.borough = now.borough AND either.week IN (now.week, past.week)
    LEFT JOIN reasons AS r1 ON (r1.week, r1.borough, r1.reason) = (now.week, now.borough, either.reason)
    LEFT JOIN reasons AS r0 ON (r0.week, r0.borough, r0.reason) = (past.week, now.borough, either.reason)
)
SELECT window_start, borough, reason, b1 - b0 AS change_min,
    (s1 - s0) * (m1 + m0 - b1 - b0) / 2 AS frequency_effect_min,
    (m1 - m0) * (s1 + s0) / 2 AS length_effect_min
FROM compared
