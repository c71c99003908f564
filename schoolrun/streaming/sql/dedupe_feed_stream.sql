SELECT DISTINCT ON (line) incident_no, occurred_at, borough, reason, company, delay_min
FROM feed_incidents
