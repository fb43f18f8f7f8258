WITH p AS {{purchase_rules: bronze_purchases}}, l AS {{detail_rules: bronze_details}}
SELECT * FROM {{fact_join}}
