WITH readable AS (
    SELECT *, regexp_extract_all(f[8], '\d+')[:7]::BIGINT[] AS part
    FROM parsed_lines
    WHERE origin = 'feed' AND reject_reason = 'timestamp'
      AND regexp_matches(f[8], '^\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}(\D|$)')
), recovered AS (
    SELECT * REPLACE (
        make_date(part[1], 1, 1) + to_months((part[2] - 1)::INT) + to_days((part[3] - 1)::INT)
        + to_hours(part[4]) + to_minutes(part[5]) + to_seconds(part[6]) + to_milliseconds(part[7])
        AS occurred_at)
    FROM readable
)
SELECT message_id, f[8] AS time_text, occurred_at,
       CASE WHEN occurred_at::TIME < '05:00:00' THEN NULL
            WHEN occurred_at::TIME < '12:00:00' THEN 'AM'
            WHEN occurred_at::TIME <= '19:00:00' THEN 'PM' END AS slot,
       borough, reason, company, delay_min
FROM recovered
