WITH arrivals AS (
    SELECT partition_no, arrived_at, date_trunc('hour', arrived_at) AS hour FROM feed_text
), gaps AS (
    SELECT partition_no, arrived_at AS silent_from, hour AS since,
           lead(arrived_at) OVER in_time AS resumed_at, lead(hour) OVER in_time AS until,
           count(*) OVER (PARTITION BY partition_no) AS own, count(*) OVER () AS total
    FROM arrivals
    WINDOW in_time AS (PARTITION BY partition_no ORDER BY arrived_at)
    QUALIFY since IS DISTINCT FROM until
), counted AS (
    SELECT *,
           (SELECT count(*) FROM arrivals
            WHERE hour > since AND coalesce(hour < until, true)) AS messages_elsewhere,
           (SELECT nullif(count(*), 0) FROM arrivals
            WHERE hour = until AND partition_no = gaps.partition_no) AS messages_on_return
    FROM gaps
)
SELECT partition_no, silent_from, resumed_at, messages_elsewhere,
       messages_elsewhere * (own / nullif(total - own, 0)) AS expected, messages_on_return
FROM counted WHERE expected >= 10
