SELECT * FROM store_purchases UNION ALL BY NAME SELECT * FROM purchase_changes
