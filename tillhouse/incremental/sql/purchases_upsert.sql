WITH decided AS {{last_changes}}
SELECT * EXCLUDE (received_at, versions), CAST(NULL AS BIGINT) AS last_change_id
FROM {{latest_purchases}} ANTI JOIN decided USING (factura)
UNION ALL
SELECT * EXCLUDE (changed_at, deleted) FROM decided WHERE NOT deleted
