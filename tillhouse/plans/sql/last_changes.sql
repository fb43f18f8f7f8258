SELECT * FROM {{changes}}
QUALIFY row_number() OVER (PARTITION BY factura ORDER BY changed_at DESC, change_id DESC) = 1
