WITH numbered AS (
    SELECT *, (occurred_at, borough, reason, company, delay_min) AS stated,
           coalesce(delay_min > 30, false) AS is_long,
           row_number() OVER (PARTITION BY incident_no ORDER BY arrived_at, message_id) AS place,
           count(*) OVER (PARTITION BY incident_no) AS messages
    FROM feed_incidents WHERE incident_no <> ''
)
SELECT a.company,
       count(*) AS incidents,
       count(*) FILTER (a.stated IS DISTINCT FROM z.stated) AS corrected,
       count(*) FILTER (a.occurred_at <> z.occurred_at) AS time_changed,
       count(*) FILTER (a.borough <> z.borough) AS borough_changed,
       count(*) FILTER (a.reason <> z.reason) AS reason_changed,
       count(*) FILTER (a.delay_min IS DISTINCT FROM z.delay_min) AS delay_changed,
       count(*) FILTER (a.is_long AND NOT z.is_long) AS long_delays_withdrawn,
       count(*) FILTER (z.is_long AND NOT a.is_long) AS long_delays_admitted,
       avg((epoch_us(z.arrived_at) - epoch_us(a.arrived_at)) / 3.6e9)
           FILTER (a.stated IS DISTINCT FROM z.stated) AS avg_hours_to_settle
FROM numbered a JOIN numbered z USING (incident_no)
WHERE a.place = 1 AND z.place = z.messages
GROUP BY a.company
