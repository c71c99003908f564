SELECT f[12] AS delay_text, delay_min, delay_rule, count(*) AS incidents
FROM feed_incidents GROUP BY ALL
