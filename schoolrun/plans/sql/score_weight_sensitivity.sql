WITH scenarios AS (
    SELECT week_start, company, reason, delay_min, unnest([15, 30, 60]) AS long_over,
           (digits // 10)::INT AS mechanical_weight, (digits % 10)::INT AS traffic_weight,
           10 - mechanical_weight - traffic_weight AS other_weight
    FROM (SELECT *, unnest(range(11, 82)) AS digits FROM archive_rows WHERE for_scores)
    WHERE traffic_weight > 0 AND other_weight > 0
), totals AS (
    SELECT mechanical_weight, traffic_weight, other_weight, long_over, week_start, company,
           sum(CASE reason WHEN 'Mechanical Problem' THEN mechanical_weight
                           WHEN 'Heavy Traffic' THEN traffic_weight
                           ELSE other_weight END * if(delay_min > long_over, 2, 1)) AS total
    FROM scenarios GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY mechanical_weight, traffic_weight, long_over, week_start
                              ORDER BY total DESC, company) AS rank
    FROM totals
)
SELECT mechanical_weight, traffic_weight, other_weight, long_over, company,
       count(*) AS top_five_weeks, count(*) FILTER (rank = 1) AS first_place_weeks
FROM ranked WHERE rank <= 5 GROUP BY ALL
