SELECT breakdown.record_id AS breakdown_id, follow_up.record_id AS follow_up_id, company, bus,
       follow_up.reason AS follow_up_reason,
       (epoch_us(follow_up.occurred_at) - epoch_us(breakdown.occurred_at)) // 1000000 AS gap_s
FROM archive_records AS breakdown JOIN archive_records AS follow_up USING (company, bus)
WHERE breakdown.reason = 'Mechanical Problem' AND bus <> ''
  AND follow_up.occurred_at > breakdown.occurred_at
  AND follow_up.occurred_at <= breakdown.occurred_at + INTERVAL 24 HOURS
