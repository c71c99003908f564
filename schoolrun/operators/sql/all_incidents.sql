-- The incidents of all three sources, with the facts that the reports go by.
WITH together AS (
    SELECT * FROM parsed_lines WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT 'archive' AS origin, *,
           CASE WHEN occurred_at::TIME < '05:00:00' THEN NULL
                WHEN occurred_at::TIME < '12:00:00' THEN 'AM'
                WHEN occurred_at::TIME <= '19:00:00' THEN 'PM' END AS slot
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(occurred_at)) AS occurred_at,
                            make_timestamp(epoch_us(ingested_at)) AS ingested_at)
          FROM incident_archive)
)
SELECT *,
       occurred_at::DATE AS occurred_on,
       time_bucket(INTERVAL 168 HOURS, occurred_at, TIMESTAMP '1970-01-01') AS week_start,
       time_bucket(INTERVAL 720 HOURS, occurred_at, TIMESTAMP '1970-01-01') AS block_start,
       coalesce(slot IS NOT NULL AND delay_min >= 0 AND borough <> '', false) AS for_boroughs,
       coalesce(slot IS NOT NULL AND delay_min >= 0 AND company IS NOT NULL, false) AS for_scores,
       CASE WHEN delay_min > 30 THEN 2 ELSE 1 END AS times_counted,
       CASE reason WHEN 'Mechanical Problem' THEN 5 WHEN 'Heavy Traffic' THEN 3 ELSE 2 END
           * times_counted AS points
FROM together
