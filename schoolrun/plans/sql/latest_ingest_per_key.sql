WITH keyed AS (
    SELECT *, 'borough' AS key_kind, borough AS key_name
    FROM archive_rows WHERE delay_min >= 0 AND borough <> ''
    UNION ALL
    SELECT *, 'reason', reason FROM archive_rows
    UNION ALL
    SELECT *, 'company', company FROM archive_rows WHERE delay_min >= 0 AND company IS NOT NULL
)
SELECT week_start AS window_start, key_kind, key_name,
       count(*) AS incidents, max(ingested_at) AS last_ingested_at,
       1 = rank() OVER (PARTITION BY week_start, key_kind
                        ORDER BY max(ingested_at) DESC) AS settled_last
FROM keyed GROUP BY week_start, key_kind, key_name
