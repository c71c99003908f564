SELECT message_id, occurred_at, borough, delay_min, arrived_at AS ingested_at
FROM feed_incidents WHERE delay_min IS NOT NULL AND borough <> ''
