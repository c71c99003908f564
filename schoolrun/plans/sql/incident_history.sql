WITH changes AS (
    SELECT *
    FROM (SELECT *, (occurred_at, borough, reason, company, delay_min) AS stated
          FROM feed_incidents WHERE incident_no <> '')
    QUALIFY stated IS DISTINCT FROM lag(stated)
        OVER (PARTITION BY incident_no ORDER BY arrived_at, message_id)
)
SELECT incident_no, row_number() OVER in_time AS version_no,
       arrived_at AS valid_from, lead(arrived_at) OVER in_time AS valid_to,
       occurred_at, borough, reason, company, delay_min
FROM changes
WINDOW in_time AS (PARTITION BY incident_no ORDER BY arrived_at, message_id)
