SELECT message_id, f[12] AS delay_text, delay_min FROM feed_incidents WHERE delay_rule = 'month'
