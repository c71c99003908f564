-- Every line of the feed and the export, with its fields in f (counted from 1) and their meaning.
WITH lines AS (
    SELECT 'feed' AS origin, * FROM feed_text
    UNION ALL BY NAME
    SELECT 'export' AS origin, file_name, line_no, line_text AS line
    FROM export_lines WHERE line_no <> 1
), fields AS (
    SELECT *, string_split(line, ';') AS f FROM lines
), texts AS (
    SELECT *,
           regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
           lower(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS delay,
           list_transform([f[8], f[19], f[17]], lambda text: CASE
               WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,3}')
                    AND text >= '0001'
               THEN try_cast(text AS TIMESTAMP) END) AS times
    FROM fields
), numbers AS (
    SELECT *,
           try_cast(regexp_extract(delay, '^[0-9]+') AS DOUBLE) AS n,
           list_position(
               ['gen-', 'feb-', 'mar-', 'apr-', 'mag-', 'giu-',
                'lug-', 'ago-', 'set-', 'ott-', 'nov-', 'dic-'], left(delay, 4)) AS month_no
    FROM texts
), rules AS (
    SELECT *,
           CASE WHEN delay = '' THEN 'blank'
                WHEN contains(delay, 'h') AND n * 60 <= 2147483647 THEN 'hours'
                WHEN NOT contains(delay, 'h') AND n <= 720 THEN 'minutes'
                WHEN month_no > 0 AND NOT contains(delay, '---') THEN 'month'
                ELSE 'invalid' END AS delay_rule
    FROM numbers
)
SELECT * EXCLUDE (name, delay, times, n, month_no),
       coalesce(len(f), 0) AS field_count,
       CASE WHEN coalesce(len(f), 0) <> 21 THEN 'field_count'
            WHEN times[1] IS NULL THEN 'timestamp' END AS reject_reason,
       times[1] AS occurred_at,
       times[2] AS updated_at,
       times[3] AS informed_at,
       CASE WHEN times[1]::TIME < '05:00:00' THEN NULL
            WHEN times[1]::TIME < '12:00:00' THEN 'AM'
            WHEN times[1]::TIME <= '19:00:00' THEN 'PM' END AS slot,
       f[2] AS incident_no,
       f[6] AS reason,
       f[10] AS borough,
       CASE WHEN regexp_full_match(name, '[^,(]*[,(]?') THEN nullif(name, '')
            ELSE regexp_extract(name, '^[^,(]*') END AS company,
       (CASE delay_rule WHEN 'blank' THEN 0 WHEN 'hours' THEN n * 60
                        WHEN 'minutes' THEN n WHEN 'month' THEN month_no END)::BIGINT AS delay_min
FROM rules
