SELECT f[11] AS company_text, company, count(*) AS incidents,
       count(*) OVER (PARTITION BY company) AS spellings
FROM all_incidents WHERE origin <> 'archive'
GROUP BY f[11], company
