WITH baselines AS (
    SELECT borough, slot, list_sort(list(delay_min))[(count(*) * 95 + 99) // 100] AS baseline_min
    FROM archive_records WHERE for_boroughs GROUP BY ALL
)
SELECT message_id, occurred_at, borough, slot, company, delay_min, baseline_min
FROM feed_incidents JOIN baselines USING (borough, slot) WHERE delay_min > baseline_min
