WITH features AS (
    SELECT origin, time_bucket(INTERVAL 7 DAY, occurred_at, TIMESTAMP '1970-01-01') AS window_start,
        unnest(['borough', 'reason', 'company', 'hour', 'delay']) AS feature,
        unnest([
            borough, reason, company, hour(occurred_at)::VARCHAR,
            CASE WHEN delay_min >= 0 THEN (delay_min // 10 * 10)::VARCHAR END
        ]) AS value
    FROM all_incidents
),
usual AS (
    SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM features WHERE origin = 'archive' GROUP BY feature, value
),
seen AS (
    SELECT window_start, feature, value, count(*) AS incidents,
        count(*) / sum(count(*)) OVER (PARTITION BY window_start, feature) AS share
    FROM features WHERE origin = 'feed' GROUP BY window_start, feature, value
),
compared AS (
    SELECT window_start, feature, sum(incidents) AS incidents, sum(share) AS share, sum(usual) AS usual
    FROM (
        SELECT *, 0 AS usual FROM seen
        UNION ALL
        SELECT window_start, feature, value, 0, 0, share
        FROM usual JOIN (SELECT DISTINCT window_start, feature FROM seen) USING (feature)
    )
    GROUP BY window_start, feature, value
)
SELECT window_start, feature, sum(incidents)::BIGINT AS incidents,
    sum(abs(share - usual)) / 2 AS distance,
    sum(CASE WHEN usual = 0 THEN share ELSE 0 END) AS unseen_share
FROM compared
GROUP BY window_start, feature
HAVING sum(usual) > 0
