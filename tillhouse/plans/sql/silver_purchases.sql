SELECT * EXCLUDE (raw) FROM {{purchase_rules: feed_union_by_name}}
