WITH p AS {{silver_purchases}}, l AS {{silver_details}}
SELECT * FROM {{fact_join}}
