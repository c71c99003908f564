SELECT message_id, reject_reason, field_count::INT AS field_count,
       CASE WHEN reject_reason = 'timestamp' THEN f[8] END AS time_text
FROM parsed_lines WHERE origin = 'feed' AND reject_reason IS NOT NULL
