SELECT * EXCLUDE (price, raw) FROM {{detail_rules: raw_details}}
