-- The cleaned changes that name an invoice, each once.
SELECT * EXCLUDE (raw), raw.change_id AS change_id, raw.changed_at AS changed_at,
    raw.change_type = 'D' AS deleted
FROM {{purchase_rules: raw_changes}}
WHERE factura IS NOT NULL
