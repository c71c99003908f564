SELECT company, block_start AS window_start,
       count(*) AS incidents,
       count(*) FILTER (f[14] = 'Y') / count(*) AS schools_told_share,
       count(*) FILTER (f[15] = 'Y') / count(*) AS families_told_share,
       count(*) FILTER (f[16] = 'Y') / count(*) AS office_told_share,
       count(*) FILTER (delay_min > 30 AND f[15] <> 'Y') AS long_delays_untold,
       count(*) FILTER (informed_at BETWEEN occurred_at AND occurred_at + INTERVAL 15 MINUTES)
           / count(*) AS prompt_share
FROM feed_incidents WHERE company IS NOT NULL GROUP BY ALL
