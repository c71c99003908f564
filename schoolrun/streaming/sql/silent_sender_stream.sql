SELECT sender, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY sender ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT sender, arrived_at FROM feed_text WHERE sender IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM feed_text))
        > arrived_at + INTERVAL 96 HOURS
