SELECT message_id, f[8] AS time_text, occurred_at
FROM parsed_lines WHERE origin = 'feed' AND field_count = 21
