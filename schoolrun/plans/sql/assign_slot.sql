SELECT message_id, occurred_at, slot FROM feed_incidents
