WITH counted AS (
    SELECT field_no::INT AS field_no, value, count(*) AS n
    FROM (SELECT unnest(range(21)) AS field_no, unnest(f) AS value
          FROM parsed_lines WHERE origin = 'export' AND field_count = 21)
    GROUP BY ALL
)
SELECT field_no,
       sum(if(value = '', n, 0))::BIGINT AS empty_values,
       count(*) FILTER (value <> '') AS distinct_values,
       sum(if(regexp_full_match(value, '[0-9]+'), n, 0))::BIGINT AS digit_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       max(if(value <> '', n, 0)) AS top_count
FROM counted GROUP BY field_no
