SELECT * EXCLUDE (price, raw), raw.received_at AS received_at
FROM {{detail_rules: distinct_raw_details}}
