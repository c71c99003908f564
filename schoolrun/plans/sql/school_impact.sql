WITH visits AS (
    SELECT DISTINCT line, occurred_on, company, delay_min,
           regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school
    FROM (SELECT *, unnest(string_split(f[7], ',')) AS item
          FROM all_incidents WHERE origin = 'export')
)
SELECT school, count(*) AS incidents, count(DISTINCT occurred_on) AS days_affected,
       coalesce(sum(delay_min), 0)::BIGINT AS delay_sum,
       first(company ORDER BY alike DESC, company) AS top_company
FROM (SELECT *, count(company) OVER (PARTITION BY school, company) AS alike FROM visits)
WHERE school <> '' GROUP BY school
