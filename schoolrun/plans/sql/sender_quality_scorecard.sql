WITH flagged AS (
    SELECT sender,
           time_bucket(INTERVAL 168 HOURS, arrived_at, TIMESTAMP '1970-01-01') AS window_start,
           reject_reason IS NOT NULL AS rejected,
           payload IS NOT NULL AND row_number()
               OVER (PARTITION BY payload ORDER BY arrived_at, message_id) > 1 AS resent,
           reject_reason IS NULL AND delay_min IS NULL AS invalid_delay,
           reject_reason IS NULL AND arrived_at > occurred_at + INTERVAL 24 HOURS AS tardy
    FROM parsed_lines WHERE origin = 'feed'
)
SELECT sender, window_start,
       count(*) AS messages,
       count(*) FILTER (rejected) AS rejected,
       count(*) FILTER (resent) AS resent,
       count(*) FILTER (invalid_delay) AS invalid_delay,
       count(*) FILTER (tardy) AS tardy,
       avg(if(rejected OR resent OR invalid_delay OR tardy, 0, 1)) AS clean_share
FROM flagged GROUP BY sender, window_start
