SELECT run_id, query_no, window_hours, direction,
       coalesce(sum(seconds) FILTER (seconds <= 10), 0) AS measured_s,
       coalesce(sum(seconds * rate) FILTER (seconds <= 10), 0) AS records,
       count(*) FILTER (seconds > 10) AS pauses,
       max(seconds) FILTER (seconds > 10) AS longest_pause_s
FROM (SELECT *, (epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER in_time) / 1e6 AS seconds
      FROM meter_rates WHERE rate IS NOT NULL
      WINDOW in_time AS (PARTITION BY run_id, query_no, window_hours, direction ORDER BY polled_at))
GROUP BY ALL
