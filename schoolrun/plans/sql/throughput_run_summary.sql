SELECT run_id, query_no, window_hours, direction,
       count(*) AS polls, count(*) - count(rate) AS failed,
       avg(rate) AS mean_rate, max(rate) AS peak_rate,
       arg_max(rate, polled_at) FILTER (rate IS NOT NULL) AS last_rate
FROM meter_rates GROUP BY ALL
