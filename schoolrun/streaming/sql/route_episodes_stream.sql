WITH gaps AS (
    SELECT *, occurred_at - INTERVAL 60 MINUTES > lag(occurred_at)
                  OVER (PARTITION BY route ORDER BY occurred_at) AS after_quiet
    FROM archive_rows WHERE route <> ''
)
SELECT route, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS incidents,
       sum(greatest(delay_min, 0))::BIGINT AS delay_sum
FROM (SELECT *, sum(if(after_quiet, 1, 0)) OVER (PARTITION BY route ORDER BY occurred_at) AS episode
      FROM gaps)
GROUP BY route, episode
HAVING last_at + INTERVAL 3601 SECONDS <= (SELECT max(occurred_at) FROM archive_rows)
