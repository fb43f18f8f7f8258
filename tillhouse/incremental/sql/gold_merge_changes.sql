WITH p AS {{purchases_upsert}}, l AS {{silver_details}}
SELECT * FROM {{fact_join}}
