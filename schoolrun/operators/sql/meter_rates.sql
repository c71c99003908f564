-- Each reply of each different poll, with its rate if it has one.
SELECT * EXCLUDE (reply),
       CASE WHEN try(json_type(reply, '$[0].avg')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try(json_extract(reply, '$[0].avg')::DOUBLE) END AS rate
FROM (SELECT run_id, query_no, window_hours, make_timestamp(epoch_us(polled_at)) AS polled_at,
             unnest(['in', 'out']) AS direction, unnest([reply_in, reply_out]) AS reply
      FROM (SELECT DISTINCT * FROM meter_polls))
