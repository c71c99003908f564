-- Each message with its payload as text. DuckDB cannot replace malformed UTF-8 in the standard
-- way, so such payloads are cut into sequences on their hex form.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
       regexp_replace(
           coalesce(
               try(decode(payload)),
               array_to_string(
                   list_transform(
                       regexp_extract_all(
                           hex(payload),
                           '(?:C[2-9A-F]|D.)[89AB].'
                           || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                           || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
                           || '|..'),
                       lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))),
                   '')),
           '\r?\n$', '') AS line
FROM feed_messages
