SELECT *,
       score / nullif(buses, 0) AS score_per_bus,
       score / sum(score) OVER (PARTITION BY month_start) AS score_share,
       sum(score) OVER (PARTITION BY company ORDER BY month_start) AS score_to_date
FROM (SELECT company, date_trunc('month', occurred_at)::DATE AS month_start,
             count(*) AS incidents, sum(delay_min)::BIGINT AS delay_sum,
             sum(points)::DOUBLE / 10 AS score, count(DISTINCT nullif(bus, '')) AS buses
      FROM archive_rows WHERE for_scores GROUP BY ALL)
