WITH p AS {{latest_purchases}}, l AS (
    SELECT * FROM {{latest_details}}
    UNION ALL BY NAME
    SELECT * FROM {{stream_dedup_details}} WHERE detalle_id IS NULL
)
SELECT * FROM {{fact_join}}
