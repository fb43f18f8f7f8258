-- Silver lines with their price, their amount in cents, their retailer and their time of landing.
SELECT * EXCLUDE (raw),
    {{cents: subtotal}} AS amount,
    string_split(raw.file_path, '/')[-1] AS nombre_archivo,
    raw.received_at AS received_at
FROM {{detail_rules: raw_details}}
