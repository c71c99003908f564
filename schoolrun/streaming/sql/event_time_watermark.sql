SELECT window_start, slot, count(*) AS incidents
FROM (SELECT date_trunc('hour', occurred_at) AS window_start, slot FROM feed_incidents)
WHERE slot IS NOT NULL
  AND window_start + INTERVAL 3601 SECOND <= (SELECT max(occurred_at) FROM feed_incidents)
GROUP BY window_start, slot
