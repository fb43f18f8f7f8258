WITH old AS (SELECT * EXCLUDE (received_at, versions) FROM {{latest_purchases}}),
new AS (SELECT * EXCLUDE (last_change_id) FROM {{purchases_upsert}}),
compared AS (
    SELECT coalesce(old.factura, new.factura) AS invoice,
        CASE
            WHEN old.factura IS NULL THEN 'added'
            WHEN new.factura IS NULL THEN 'removed'
            ELSE 'changed'
        END AS difference,
        to_json(old) AS old_row, to_json(new) AS new_row,
        old.estado AS old_estado, new.estado AS new_estado
    FROM old FULL JOIN new ON old.factura = new.factura
)
SELECT invoice AS factura, difference,
    list_sort(list_filter(
        CASE WHEN difference = 'changed' THEN json_keys(old_row) ELSE [] END,
        lambda name: json_extract_string(old_row, name) IS DISTINCT FROM json_extract_string(new_row, name)
    )) AS changed_columns,
    old_estado, new_estado
FROM compared
WHERE difference <> 'changed' OR len(changed_columns) > 0
