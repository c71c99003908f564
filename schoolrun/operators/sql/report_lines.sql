-- The text of the three reports.
SELECT origin, query_no, window_hours, window_start, incidents::BIGINT AS incidents,
       strftime(window_start, '%Y-%m-%dT%H:%M') || ', ' || body AS line
FROM (
    SELECT origin, 1 AS query_no, window_hours, window_start, sum(incidents) AS incidents,
           string_agg(borough || ', ' || if(avg_delay_min < 1e7, plain, scientific), ', '
                      ORDER BY borough) AS body
    FROM (SELECT *, avg_delay_min::VARCHAR AS plain, replace(plain, '.', '') AS digits,
                 digits[1] || '.' || digits[2] || rtrim(digits[3:], '0')
                 || 'E' || (strpos(plain, '.') - 2) AS scientific
          FROM borough_averages)
    GROUP BY ALL
    UNION ALL
    SELECT origin, 2, window_hours, window_start, sum(am_count + pm_count),
           ' AM: ' || array_to_string(list(reason ORDER BY am_count DESC, reason)[:3], ', ') ||
           '; PM: ' || array_to_string(list(reason ORDER BY pm_count DESC, reason)[:3], ', ')
    FROM reason_counts GROUP BY ALL
    UNION ALL
    SELECT origin, 3, window_hours, window_start, sum(incidents),
           string_agg(company || ', ' || (mechanical * 5e-1 + traffic * 3e-1 + other * 2e-1), ', '
                      ORDER BY rank) FILTER (rank <= 5)
    FROM company_ranks GROUP BY ALL
)
