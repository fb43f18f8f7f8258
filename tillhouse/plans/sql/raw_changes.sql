SELECT DISTINCT * FROM purchase_changes
