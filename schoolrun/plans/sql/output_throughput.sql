WITH counts AS (
    SELECT query_no, window_hours,
           time_bucket(INTERVAL 168 HOURS, closed_at, TIMESTAMP '1970-01-01') AS bucket_start,
           count(DISTINCT window_start) AS records
    FROM published_incidents GROUP BY ALL
)
SELECT *,
       (sum(records) OVER (PARTITION BY query_no, window_hours
                           ORDER BY bucket_start))::BIGINT AS total_records,
       records / 604800 AS records_per_s
FROM counts
