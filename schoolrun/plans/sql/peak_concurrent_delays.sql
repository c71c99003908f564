WITH spans AS (
    SELECT borough, occurred_at AS began, occurred_at + to_minutes(delay_min) AS ended
    FROM archive_records WHERE delay_min BETWEEN 1 AND 720 AND borough <> ''
), instants AS (
    SELECT borough, began AS instant FROM spans
    UNION
    SELECT borough, date_trunc('day', ended) FROM spans
), levels AS (
    SELECT instants.borough, instant, count(*) AS in_progress
    FROM instants
    JOIN spans ON spans.borough = instants.borough AND began <= instant AND instant < ended
    GROUP BY ALL
)
SELECT borough, instant::DATE AS active_on, max(in_progress) AS peak_delays,
       first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM levels GROUP BY ALL
