SELECT message_id, occurred_at, borough, delay_min, reason, company, slot FROM feed_incidents
