SELECT message_id, partition_no, log_offset, arrived_at::DATE AS arrival_date,
       octet_length(payload) AS payload_bytes, line
FROM feed_text
