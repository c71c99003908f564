SELECT occurred_on,
       count(*) AS incidents,
       count(*) FILTER (delay_min IS NULL) AS invalid_delay,
       count(*) FILTER (borough = '') AS no_borough,
       count(*) FILTER (company IS NULL) AS no_company,
       count(*) FILTER (slot IS NULL) AS off_hours,
       count(slot) AS in_reason_report,
       count(*) FILTER (for_boroughs) AS in_borough_report,
       count(*) FILTER (for_scores) AS in_company_report
FROM feed_incidents GROUP BY ALL
