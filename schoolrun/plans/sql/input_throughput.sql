WITH counts AS (
    SELECT interval_s,
           time_bucket(to_seconds(interval_s), arrived_at, TIMESTAMP '1970-01-01') AS bucket_start,
           count(*) AS records
    FROM (SELECT arrived_at, unnest([1, 3600]) AS interval_s
          FROM feed_incidents WHERE delay_min >= 0 AND borough <> '')
    GROUP BY ALL
)
SELECT *,
       (sum(records) OVER (PARTITION BY interval_s ORDER BY bucket_start))::BIGINT AS total_records,
       records / interval_s AS records_per_s
FROM counts
