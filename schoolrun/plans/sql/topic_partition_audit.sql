WITH replayed AS (
    SELECT *, max(ms) OVER (PARTITION BY partition_no ORDER BY log_offset) - ms AS disorder
    FROM (SELECT *, if(reject_reason IS NULL, epoch_ms(occurred_at), NULL) AS ms
          FROM parsed_lines WHERE origin = 'feed')
)
SELECT partition_no,
       count(*) AS messages,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(ms) AS incidents,
       count(*) FILTER (disorder > 1000) AS out_of_order,
       max(disorder) AS max_disorder_ms,
       max(max(ms)) OVER () - max(ms) AS lag_ms
FROM replayed GROUP BY partition_no
