SELECT *,
       points::DOUBLE / 10 AS score,
       row_number() OVER (PARTITION BY origin, window_hours, window_start
                          ORDER BY points DESC, company) AS rank
FROM (SELECT origin, window_hours, window_start, company,
             count(*) AS incidents,
             sum(if(reason = 'Mechanical Problem', times_counted, 0))::BIGINT AS mechanical,
             sum(if(reason = 'Heavy Traffic', times_counted, 0))::BIGINT AS traffic,
             sum(times_counted)::BIGINT - mechanical - traffic AS other,
             sum(points)::BIGINT AS points
      FROM windowed_incidents WHERE for_scores AND window_hours < 720
      GROUP BY origin, window_hours, window_start, company)
