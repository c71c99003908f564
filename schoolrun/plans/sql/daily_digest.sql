WITH boroughs AS (
    SELECT window_start, list({'borough': borough, 'avg_delay_min': avg_delay_min}
                              ORDER BY borough) AS averages
    FROM borough_averages WHERE origin = 'archive' AND window_hours = 24 GROUP BY ALL
), reasons AS (
    SELECT window_start,
           list(reason ORDER BY am_count DESC, reason)[:3] AS am_reasons,
           list(reason ORDER BY pm_count DESC, reason)[:3] AS pm_reasons
    FROM reason_counts WHERE origin = 'archive' AND window_hours = 24 GROUP BY ALL
), companies AS (
    SELECT window_start, list(company ORDER BY rank)[:5] AS leaders
    FROM company_ranks WHERE origin = 'archive' AND window_hours = 24 GROUP BY ALL
)
SELECT window_start::DATE AS occurred_on, coalesce(averages, []) AS boroughs,
       am_reasons, pm_reasons, coalesce(leaders, []) AS companies
FROM reasons LEFT JOIN boroughs USING (window_start) LEFT JOIN companies USING (window_start)
