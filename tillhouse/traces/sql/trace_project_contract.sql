SELECT * EXCLUDE (received_at, es_regalo, nota) FROM {{feed_union_by_name}}
