SELECT occurred_on, coalesce(slot, 'OFF') AS slot, borough, reason, company,
       count(*) AS incidents,
       count(*) FILTER (delay_min >= 0) AS valid_delays,
       sum(greatest(delay_min, 0))::BIGINT AS delay_sum,
       count(*) FILTER (delay_min > 30) AS long_delays
FROM archive_rows GROUP BY ALL
