-- Silver purchases with the time at which each row landed.
SELECT * EXCLUDE (raw), raw.received_at AS received_at FROM {{purchase_rules: feed_union_by_name}}
