WITH counts AS (
    SELECT borough, occurred_on, count(*) AS n FROM archive_records WHERE borough <> '' GROUP BY ALL
), calendar AS (
    SELECT borough,
           unnest((SELECT generate_series(min(occurred_on), max(occurred_on), INTERVAL 1 DAY)
                   FROM archive_rows))::DATE AS occurred_on
    FROM (SELECT DISTINCT borough FROM counts)
), compared AS (
    SELECT borough, occurred_on, coalesce(n, 0) AS incidents,
           median(coalesce(n, 0)::DOUBLE) OVER history AS usual,
           mad(coalesce(n, 0)::DOUBLE) OVER history AS spread
    FROM calendar LEFT JOIN counts USING (borough, occurred_on)
    WINDOW history AS (PARTITION BY borough, isodow(occurred_on) ORDER BY occurred_on
                       ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *, incidents > usual + 3 * greatest(spread, 1) AS is_spike
FROM compared WHERE occurred_on >= (SELECT min(occurred_on) + 56 FROM archive_rows)
