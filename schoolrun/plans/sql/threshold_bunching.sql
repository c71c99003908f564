WITH counts AS (
    SELECT company, count(*) AS own,
           count(*) FILTER (delay_min <= 30) AS just_under,
           count(*) FILTER (delay_min > 30) AS just_over
    FROM archive_records WHERE company IS NOT NULL AND delay_min BETWEEN 21 AND 40
    GROUP BY company
), rest AS (
    SELECT *, nullif(sum(own) OVER () - own, 0) AS others,
           sum(just_under) OVER () - just_under AS others_under,
           sum(just_under) OVER () / sum(own) OVER () AS pooled
    FROM counts
)
SELECT company, just_under, just_over,
       just_under / own AS under_share, others_under / others AS others_under_share,
       (under_share - others_under_share)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / own + 1 / others)), 0) AS z_score
FROM rest
